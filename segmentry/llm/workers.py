"""Helpers for running Python code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import segmentry
from segmentry.sources.files import Folder
from segmentry.sources.scratch import scratch_path

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

SLICE_BYTES = 4 * 1024 * 1024

# Minimum size counted per row, which also caps the number of rows in a slice.
ROW_BYTES = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 16 * 1024 * 1024
_MAX_CACHED_KEY_LENGTH = 64
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured.

    Each batch is copied several times in off-heap memory, where Spark cannot spill it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(segmentry.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    directory, _, filename = f"{scratch_path(spark)}.zip".rpartition("/")
    Folder(spark, directory).create_file(filename, buffer.getvalue())
    sc.addPyFile(f"{directory}/{filename}")
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def lazy_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per worker process.

    The arguments are broadcast, so their size must not grow with the data (e.g. a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast(_LazyValue(factory, args))
    return lambda: broadcast.value.built


@dataclass
class _LazyValue:
    build: Callable[..., Any]
    inputs: tuple

    @cached_property
    def built(self) -> Any:
        return self.build(*self.inputs)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, treating null as empty."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with up to about ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            np.maximum(byte_lengths(batch[column]), ROW_BYTES), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise hold their peak memory in later stages.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()


class BoundedCache(dict):
    """A bounded cache that memoizes a function's results for short string keys."""

    def __init__(self, func: Callable[[Any], Any], capacity: int) -> None:
        self._function, self._capacity = func, capacity

    def __missing__(self, key: str | bytes) -> Any:
        value = self._function(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            # Frequent keys tend to appear early, so evict the newest half when the cache is full.
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[key] = value
        return value
