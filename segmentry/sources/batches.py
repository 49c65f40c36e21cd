"""Tables written in numbered batches, for streaming and incremental loads.

Writes are idempotent: rewriting a batch number overwrites that batch, so a job that restarts and
replays its last batch neither loses nor duplicates rows.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.functions.columns import quote_identifiers
from segmentry.sources.files import Folder
from segmentry.sources.literal import literal_table
from segmentry.sources.store import current_version, write_table


class BatchTable:
    """A table that reads as the union of its committed batches."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str
    ) -> None:
        self.spark, self.location = spark, location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _batch_location(self, batch_id: int) -> str:
        return f"{self.location}/batch-{batch_id:06d}"

    def _started(self) -> list[int]:
        names = Folder(self.spark, self.location).names()
        matches = (re.fullmatch(r"batch-(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        versions = (
            current_version(self.spark, self._batch_location(n)) for n in batch_ids
        )
        committed_paths = [version for version in versions if version]
        if not committed_paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*committed_paths)

    def put(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        return write_table(
            df.select(*quote_identifiers(self.schema.names)),
            self._batch_location(batch_id),
        )

    def last_number(self, before: int | None = None) -> int:
        """Return the last committed batch ID, optionally below ``before``, or -1 if none exists."""
        for batch_id in reversed(self._started()):
            in_range = before is None or batch_id < before
            if in_range and current_version(self.spark, self._batch_location(batch_id)):
                return batch_id
        return -1

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it is not committed."""
        return self._read([batch_id])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._started())
