"""Capture executed plans and shuffle metrics through a temporary Spark event log."""

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_UNSCALABLE_PLAN_PATTERN = re.compile(r"CartesianProduct|NestedLoopJoin|percentile\(")
_PYTHON_UDF_PATTERN = re.compile(r"EvalPython|InPandas|InArrow")


@dataclass
class ExecutionMetrics:
    """Executed physical plans, the job count, and the number of shuffle records written.

    ``most_received`` is the maximum number of shuffle records read by a single task, and
    ``shuffled_bytes`` is the total shuffle write size.
    """

    plans: list[str] = field(default_factory=list)
    n_jobs: int = 0
    n_shuffled: int = 0
    most_received: int = 0
    shuffled_bytes: int = 0

    @property
    def unscalable_steps(self) -> set[str]:
        """Cartesian products, nested loop joins and exact percentiles found in the plans."""
        return set(_UNSCALABLE_PLAN_PATTERN.findall("".join(self.plans)))

    @property
    def python_steps(self) -> set[str]:
        """Plan operators that run Python on the executors."""
        return set(_PYTHON_UDF_PATTERN.findall("".join(self.plans)))


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for a ``with`` block. They are populated when the block exits."""
    metrics = ExecutionMetrics()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    for setting in "compress", "rolling.enabled":
        conf.set(f"spark.eventLog.{setting}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["physicalPlanDescription"])
            metrics.n_jobs += event["Event"] == "SparkListenerJobStart"
            written = event.get("Task Metrics", {}).get("Shuffle Write Metrics", {})
            metrics.n_shuffled += written.get("Shuffle Records Written", 0)
            metrics.shuffled_bytes += written.get("Shuffle Bytes Written", 0)
            read = event.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
            metrics.most_received = max(
                metrics.most_received, read.get("Total Records Read", 0)
            )
