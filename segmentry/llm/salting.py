"""Salted joins that spread skewed keys across all tasks, regardless of table size.

Each row is assigned a salt, with at least one salt bucket per shuffle partition. The other side is
replicated only to the salts that each key actually uses, so single-row keys are not duplicated and
no task collects more than the set of salts for a key. Join keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from segmentry.session import shuffle_partitions

# Fewer salt buckets would hash unevenly, even across a small number of partitions.
_MIN_SALT_BUCKETS = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    ``salt_by`` is the column hashed to derive the salt. Its values should vary within each key.
    """
    salted = _with_salt(df, salt_by)
    lookup_with_salts = (
        salted.groupBy(*keys).agg(_collect_salts()).join(lookup_df, list(keys))
    )
    return _join_replicated(salted, lookup_with_salts, keys, how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task.

    Groups whose aggregates do not satisfy ``having`` are filtered out.
    """
    salted = _with_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(_collect_salts(), *agg_exprs)
    return _join_replicated(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = max(shuffle_partitions(df.sparkSession), _MIN_SALT_BUCKETS)
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)).cast("int"))


def _collect_salts() -> Column:
    return collect_set("_salt").alias("_salts")


def _join_replicated(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = groups.withColumn("_salt", explode("_salts")).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
