"""Scratch tables in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are materialized here. Unlike cached blocks, the
files survive executor loss, support column pruning, and give the planner size statistics.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

from segmentry.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"segmentry-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    result = materialize(df.observe(observation, count(when(condition, 1)).alias("n")))
    return result, observation.get["n"]


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its plan is only a file scan with optional projections."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return df if plan.nodeName() == "LogicalRelation" else materialize(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block, for jobs that must not leave scratch files."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors, valid until the application ends."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    Folder(spark, run_dir).create_temporary()
    return f"{run_dir}/{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
