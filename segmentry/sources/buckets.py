"""Tables bucketed by key, so that they can be joined and updated without a shuffle.

Every write is a standard bucketed Parquet output, and a small manifest records which writes make
up each bucket. Only the incoming batch is shuffled, and only the buckets that contain its keys are
read. Spark gets bucketing metadata only from its catalog, so each read or write temporarily
registers an external table.
"""

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from segmentry.functions.columns import quote_identifiers
from segmentry.operators.aggregates import dedup_by_key
from segmentry.session import shuffle_partitions
from segmentry.sources.files import Folder
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import scratch_path
from segmentry.sources.store import next_version, save_model, iter_saved_models

# Bucket ID (zero-padded, as in file names) -> write directory name -> size in bytes.
Parts = dict[str, dict[str, int]]

# A part is compacted with all newer parts once their total size reaches this fraction of its size.
_COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class BucketManifest:
    """Table snapshot as of batch ``number``. Each bucket's parts are listed oldest first."""

    number: int
    n_buckets: int
    parts: Parts


class BucketedTable:
    """A bucketed table written in numbered batches. Keys must not be null.

    ``combine`` reduces rows by key and must give the same result on partially combined input. It
    is applied on read, and when a bucket with at least ``min_parts`` parts is compacted. The bucket
    count is the session's number of shuffle partitions when the first batch is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        min_parts: int = 8,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._combine = combine
        self._min_parts = min_parts
        # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
        self._writes = Folder(spark, f"{location}/rows").full_path()
        self._layouts = f"{location}/layout"

    def last_number(self) -> int:
        """Return the last committed batch ID, or -1 if none exists."""
        return self._layout().number

    def add(
        self, batch_id: int, df: DataFrame, *, replace_all: bool = False
    ) -> DataFrame:
        """Write a batch atomically and return a DataFrame that reads it back.

        Rewriting the last batch ID overwrites that batch.
        """
        previous_manifest = self._layout(before=batch_id)
        n_buckets = previous_manifest.n_buckets
        batch_df = self._combine(df.select(*quote_identifiers(self.schema.names)))
        new_parts = self._write(
            batch_df.repartition(n_buckets, *quote_identifiers(self.keys)), n_buckets
        )
        parts = defaultdict(dict, {} if replace_all else previous_manifest.parts)
        for bucket, part in new_parts.items():
            parts[bucket] |= part
        to_compact = {
            bucket: names for bucket in new_parts if (names := self._due(parts[bucket]))
        }
        if to_compact:
            compacted = self._write(
                self._combine(self._scan(to_compact, n_buckets)), n_buckets
            )
            for bucket, names in to_compact.items():
                retained = {
                    name: size
                    for name, size in parts[bucket].items()
                    if name not in names
                }
                parts[bucket] = retained | compacted.get(bucket, {})
        save_model(
            self.spark, BucketManifest(batch_id, n_buckets, dict(parts)), self._layouts
        )
        return self._scan(new_parts, n_buckets)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        manifest = self._layout()
        return self._combine(self._scan(manifest.parts, manifest.n_buckets))

    def matching(self, lookup_df: DataFrame | None) -> DataFrame:
        """Return rows whose key is in ``lookup_df``, or all rows if None. Key types must match."""
        if lookup_df is None:
            return self.read()
        manifest = self._layout()
        keys_df = lookup_df.select(*quote_identifiers(self.keys))
        bucket_expr = pmod(
            F.hash(*quote_identifiers(self.keys)), lit(manifest.n_buckets)
        )
        bucket_ids = {
            f"{bucket:05d}"
            for (bucket,) in keys_df.select(bucket_expr).distinct().collect()
        }
        stored_df = self._scan(
            {b: manifest.parts.get(b, {}) for b in bucket_ids}, manifest.n_buckets
        )
        partitioned_keys_df = keys_df.distinct().repartition(
            manifest.n_buckets, *quote_identifiers(self.keys)
        )
        return self._combine(
            stored_df.join(
                partitioned_keys_df.hint("shuffle_hash"), self.keys, "left_semi"
            )
        )

    def _layout(self, before: int | None = None) -> BucketManifest:
        manifests = iter_saved_models(self.spark, BucketManifest, self._layouts)
        candidates = (
            manifest
            for manifest in manifests
            if before is None or manifest.number < before
        )
        return next(candidates, BucketManifest(-1, shuffle_partitions(self.spark), {}))

    def _due(self, part_sizes: dict[str, int]) -> list[str]:
        """Return the parts of a bucket that should be compacted into one."""
        names = list(part_sizes)
        sizes = list(part_sizes.values())
        for start in range(len(part_sizes) - self._min_parts + 1):
            if sum(sizes[start + 1 :]) >= _COMPACTION_RATIO * sizes[start]:
                return names[start:]
        return []

    def _write(self, df: DataFrame, n_buckets: int) -> Parts:
        path = next_version(self.spark, self._writes)
        writer = df.write.bucketBy(n_buckets, *self.keys).sortBy(*self.keys)
        with _temp_table_name(self.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)
        bucket_sizes = Counter()
        for file_name, size in Folder(self.spark, path).sizes().items():
            if match := re.fullmatch(r"part-.*_(\d+)\.c\d+.*", file_name):
                bucket_sizes[match[1]] += size
        return {
            bucket: {path.rpartition("/")[2]: size}
            for bucket, size in bucket_sizes.items()
        }

    def _scan(self, parts: Mapping[str, Iterable[str]], n_buckets: int) -> DataFrame:
        """Read the given parts of each bucket in a single bucketed scan."""
        buckets_by_write = defaultdict(list)
        for bucket, names in parts.items():
            for name in names:
                buckets_by_write[name].append(bucket)
        if not buckets_by_write:
            return literal_table(self.spark, [], self.schema)
        globs = ",".join(
            f"{name}/part-*_{{{','.join(buckets)}}}.c*"
            for name, buckets in buckets_by_write.items()
        )
        location = f"{self._writes}/{{{globs}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(quote_identifiers(self.keys))}) INTO {n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(name)


class KeyedTable:
    """A bucketed table with one row per key, maintained by upserts.

    Deduplication keeps the first row per key in ``precedence`` order. Ties go to the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        min_parts: int = 8,
    ) -> None:
        metadata_fields = [
            StructField("_batch", LongType()),
            StructField("_removed", BooleanType()),
        ]

        def deduplicate(df: DataFrame) -> DataFrame:
            return dedup_by_key(df, keys, [*precedence, desc("_batch")])

        storage_schema = StructType([*schema, *metadata_fields])
        self._rows = BucketedTable(
            spark, location, storage_schema, keys, deduplicate, min_parts
        )

    def last_number(self) -> int:
        """Return the batch ID of the last committed upsert, or -1 if none exists."""
        return self._rows.last_number()

    def upsert(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert rows by key. Rows where ``removed`` is true are tombstones that delete the key."""
        metadata_columns = {
            "_batch": lit(batch_id).cast("bigint"),
            "_removed": lit(False) if removed is None else removed,
        }
        self._rows.add(batch_id, df.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Read the table as of its last committed upsert."""
        return _drop_tombstones_and_metadata(self._rows.read())

    def matching(self, lookup_df: DataFrame | None) -> DataFrame:
        """Return rows whose key is in ``lookup_df``, or all rows if None."""
        return _drop_tombstones_and_metadata(self._rows.matching(lookup_df))


def bucketed_copy(df: DataFrame, keys: Sequence[str]) -> BucketedTable:
    """Write a bucketed copy to scratch storage for repeated key lookups across batches."""
    table = BucketedTable(
        df.sparkSession, scratch_path(df.sparkSession), df.schema, keys
    )
    table.add(0, df)
    return table


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter("NOT _removed").drop("_batch", "_removed")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table keeps its files, so existing DataFrames over it remain valid.
    """
    name = f"segmentry_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
