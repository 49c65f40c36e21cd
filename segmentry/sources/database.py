"""Read tables and query results from a SQL database using partitioned JDBC reads.

A database is configured by session settings prefixed with ``spark.segmentry.database.<name>.``:

* ``url``: the JDBC URL, without credentials;
* ``connections``: the number of key ranges to read in parallel, 8 by default;
* ``user`` and ``password``: set at application submission, falling back to the environment
  variables ``SEGMENTRY_<NAME>_USER`` and ``SEGMENTRY_<NAME>_PASSWORD``.

Credentials are passed only as connection properties, which Spark omits from query plans and logs.
"""

import os
import re
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.functions.columns import col, require_columns

SETTINGS_PREFIX = "spark.segmentry.database"
EXTRACT_PREFIX = "spark.segmentry.extract"
DEFAULT_CONNECTIONS = 8

_SLICES_PER_PROBE = 64
_CREDENTIALS_IN_URL = re.compile(r"//[^/]*@|\b(user|password|pwd)\s*=", re.IGNORECASE)


class _KeyRange(NamedTuple):
    low: int
    high: int
    n_rows: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database. Credentials are excluded from the repr."""

    url: str
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def __post_init__(self) -> None:
        if _CREDENTIALS_IN_URL.search(self.url):
            raise ValueError(
                "Give the user and password as settings, not inside the URL"
            )
        if self.connections < 1:
            raise ValueError(
                f"A database needs at least one connection, got {self.connections}"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Create a ``Database`` from the session settings for ``name``."""

        def get_setting(key: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}.{key}", None)

        def get_credential(key: str) -> str | None:
            submitted_value = spark.sparkContext.getConf().get(
                f"{SETTINGS_PREFIX}.{name}.{key}"
            )
            if get_setting(key) != submitted_value:
                raise ValueError(
                    f"Give the {key} of database {name!r} at submission or in the environment: "
                    "Spark writes settings made later into its event log unmasked"
                )
            return submitted_value or os.environ.get(f"SEGMENTRY_{name}_{key}".upper())

        url = get_setting("url")
        if not url:
            raise ValueError(
                f"Database {name!r} is unknown: set {SETTINGS_PREFIX}.{name}.url"
            )
        connections = int(get_setting("connections") or DEFAULT_CONNECTIONS)
        return cls(url, get_credential("user"), get_credential("password"), connections)

    @property
    def properties(self) -> dict[str, str]:
        """Connection properties for Spark's JDBC reader or writer."""
        options = {"user": self.user, "password": self.password, "fetchsize": "10000"}
        return {key: value for key, value in options.items() if value is not None}

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        key: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a full table, returning each row exactly once.

        If ``key`` (an integer column) is given, the read is range-partitioned on it with roughly
        equal row counts per partition. If ``schema`` is given, its columns are matched
        case-insensitively, then renamed and cast to conform to it.
        """
        return self._read(spark, table, self.key_conditions(spark, table, key), schema)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        key: str | None = None,
        schema: StructType | None = None,
        key_table: str | None = None,
    ) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame.

        Pass ``key_table``, the source table of ``key``, to compute partition bounds from that
        table and avoid re-running the query.
        """
        subquery = f"({query}) answer"
        predicates = self.key_conditions(spark, key_table or subquery, key)
        return self._read(spark, subquery, predicates, schema)

    def key_conditions(
        self, spark: SparkSession, table: str, key: str | None
    ) -> list[str]:
        """Return JDBC predicates that partition all key values, including null, across connections.

        Equal strides between the min and max key would put most rows in one partition when keys
        are skewed, so the bounds are derived from per-range row counts computed in the database.
        """
        if key is None or self.connections == 1:
            return []
        key_stats_sql = (
            f"SELECT MIN({key}) lo, MAX({key}) hi, COUNT({key}) n FROM {table}"
        )
        pending = self._probe(spark, key_stats_sql)
        rows_per_partition = (
            sum(key_range.n_rows for key_range in pending) / self.connections
        )
        bounds, cumulative_rows = [], 0
        while pending:
            key_range = pending.pop()
            if (
                key_range.n_rows > rows_per_partition / 2
                and key_range.low < key_range.high
            ):
                pending += sorted(
                    self._probe(spark, _slice_counts_sql(table, key, key_range)),
                    reverse=True,
                )
                continue
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(key_range.low)
            cumulative_rows += key_range.n_rows
        if not bounds:
            return []
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _probe(self, spark: SparkSession, query: str) -> list[_KeyRange]:
        rows = self._read(spark, f"({query}) probe", [], None).collect()
        return [
            _KeyRange(int(low), int(high), int(n_rows))
            for low, high, n_rows in rows
            if n_rows
        ]

    def _read(
        self,
        spark: SparkSession,
        relation: str,
        predicates: list[str],
        schema: StructType | None,
    ) -> DataFrame:
        df = spark.read.jdbc(
            self.url,
            relation,
            predicates=predicates or None,
            properties=self.properties,
        )
        if schema is None:
            return df
        canonical_names = {name.lower(): name for name in schema.names}
        df = df.toDF(*(canonical_names.get(name.lower(), name) for name in df.columns))
        require_columns(df, schema.names)
        return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def _slice_counts_sql(table: str, key: str, keys: _KeyRange) -> str:
    """Build SQL for the min key, max key and row count of each equal-width slice of a key range.

    The SQL uses only comparisons, because integer arithmetic differs between databases.
    """
    stride = (keys.high - keys.low) // _SLICES_PER_PROBE + 1
    bounds = range(keys.low + stride, keys.high + 1, stride)
    when_clauses = " ".join(
        f"WHEN {key} < {bound} THEN {i}" for i, bound in enumerate(bounds)
    )
    return (
        "SELECT MIN(k) lo, MAX(k) hi, COUNT(*) n FROM "
        f"(SELECT {key} k, CASE {when_clauses} ELSE {len(bounds)} END slice_no FROM {table} "
        f"WHERE {key} BETWEEN {keys.low} AND {keys.high}) sliced GROUP BY slice_no"
    )


def read_extract(spark: SparkSession, name: str) -> DataFrame:
    """Read the table or query configured under ``spark.segmentry.extract.<name>.*``.

    Requires ``database`` and either ``query`` or ``table``. If both are set, ``table`` is the
    source table of the query's partition key. ``key`` and ``schema`` (a DDL string) are optional.
    """
    database_name, query, table, key, schema_ddl = (
        spark.conf.get(f"{EXTRACT_PREFIX}.{name}.{setting}", None)
        for setting in ("database", "query", "table", "key", "schema")
    )
    if not database_name or not (query or table):
        raise ValueError(
            f"Set {EXTRACT_PREFIX}.{name}.database, and its query or table"
        )
    database = Database.from_settings(spark, database_name)
    schema = StructType.fromDDL(schema_ddl) if schema_ddl else None
    if query:
        return database.read_query(spark, query, key, schema, key_table=table)
    return database.read_table(spark, table, key, schema)
