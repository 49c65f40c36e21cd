"""Versioned storage for tables and models.

A location contains numbered directories (``v000001``, ``v000002``, ...), each a standard Spark
output. Readers use the latest version with a ``_SUCCESS`` marker, so reruns do not duplicate rows,
partial writes are never visible, and the last committed version stays readable during a write.
Nothing is overwritten or deleted; cleaning up old versions is the owner's responsibility.
"""

import dataclasses
import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from segmentry.session import run_concurrently
from segmentry.sources.files import Folder
from segmentry.sources.scratch import scratch_path

Model = TypeVar("Model")

SUCCESS_MARKER = "_SUCCESS"
_MODEL_FILE = "model.json"


def _version_name(number: int) -> str:
    return f"v{number:06d}"


def _version_numbers(folder: Folder) -> list[int]:
    return sorted(
        int(name[1:]) for name in folder.names() if re.fullmatch(r"v\d{6,}", name)
    )


def next_version(spark: SparkSession, location: str) -> str:
    """Return the path for the next version at ``location``."""
    max_version = max(_version_numbers(Folder(spark, location)), default=0)
    return f"{location}/{_version_name(max_version + 1)}"


def current_version(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    return next(_committed_versions(spark, location), None)


def _committed_versions(spark: SparkSession, location: str) -> Iterator[str]:
    folder = Folder(spark, location)
    for number in reversed(_version_numbers(folder)):
        if folder.contains(f"{_version_name(number)}/{SUCCESS_MARKER}"):
            yield f"{location}/{_version_name(number)}"


def commit_version(spark: SparkSession, version_path: str) -> None:
    """Make a version visible to readers, even on clusters where Spark writes no success marker."""
    folder = Folder(spark, version_path)
    if not folder.contains(SUCCESS_MARKER):
        folder.create_text(SUCCESS_MARKER, "")


def _require_version(spark: SparkSession, location: str) -> str:
    version_path = current_version(spark, location)
    if version_path is None:
        raise FileNotFoundError(f"Nothing finished is stored at {location}")
    return version_path


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next version at ``location`` and read it back."""
    spark = df.sparkSession
    version_path = next_version(spark, location)
    df.write.parquet(version_path, partitionBy=list(partition_by) or None)
    commit_version(spark, version_path)
    return spark.read.schema(df.schema).parquet(version_path)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return spark.read.parquet(_require_version(spark, location))


def save_model(spark: SparkSession, model: Any, location: str) -> None:
    """Save a fitted model (a dataclass of plain values) as JSON."""
    version_path = next_version(spark, location)
    payload = {"kind": type(model).__name__, "fields": dataclasses.asdict(model)}
    Folder(spark, version_path).create_text(
        _MODEL_FILE, json.dumps(payload, indent=2, default=str)
    )
    commit_version(spark, version_path)


def load_model(spark: SparkSession, model_cls: type[Model], location: str) -> Model:
    """Load the latest committed version of a model."""
    return _read_model(spark, model_cls, _require_version(spark, location))


def iter_saved_models(
    spark: SparkSession, model_cls: type[Model], location: str
) -> Iterator[Model]:
    """Lazily load the committed versions of a model, newest first."""
    return (
        _read_model(spark, model_cls, path)
        for path in _committed_versions(spark, location)
    )


def _read_model(
    spark: SparkSession, model_cls: type[Model], version_path: str
) -> Model:
    payload = json.loads(Folder(spark, version_path).read_text(_MODEL_FILE))
    if payload["kind"] != model_cls.__name__:
        raise TypeError(
            f"{version_path} holds a {payload['kind']}, not a {model_cls.__name__}"
        )
    return model_cls(**payload["fields"])


class Target:
    """A job's output directory, which stores tables, reports and models by name.

    If no folder is given, outputs go to scratch storage and last until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else scratch_path(spark)

    def location(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output has a committed version."""
        return current_version(self.spark, self.location(name)) is not None

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        return write_table(df, self.location(name), partition_by)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return read_table(self.spark, self.location(name))

    def save(self, name: str, model: Any) -> None:
        """Save a fitted model."""
        save_model(self.spark, model, self.location(name))

    def load(self, name: str, model_cls: type[Model]) -> Model:
        """Load a previously saved model."""
        return load_model(self.spark, model_cls, self.location(name))
