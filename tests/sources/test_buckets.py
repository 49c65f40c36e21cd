import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, raise_error, rand

from segmentry.sources.buckets import BucketedTable, KeyedTable
from segmentry.sources.files import Folder
from tests.event_log import recorded
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "k bigint, v int"


@pytest.fixture
def large(spark, target, no_broadcasts):
    """Return a KeyedTable with 200,000 keys and a low compaction threshold."""
    df = spark.range(200_000).selectExpr("id AS k", "0 AS v")
    keyed_table = KeyedTable(spark, target, df.schema, ["k"], min_parts=3)
    keyed_table.upsert(0, df)
    return keyed_table


@pytest.mark.parametrize("min_parts", [2, 100])
def test_upsert_inserts_updates_and_deletes_by_key(spark, table, target, min_parts):
    path = os.path.relpath(f"{target}/it's here")
    keyed_table = KeyedTable(
        spark, path, table(SCHEMA, []).schema, ["k"], min_parts=min_parts
    )
    batches, expected = [
        {1: 1, 2: 2, 3: 3},
        {1: None, 2: 5},
        {3: None, 4: 4},
        {},
        {1: 9},
    ], {}
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(
            batch_id, table(SCHEMA, list(rows.items())), removed=isnull("v")
        )
        expected = {k: v for k, v in (expected | rows).items() if v is not None}
        assert_same_rows(keyed_table.read(), expected.items())
    assert not spark.catalog.listTables(pattern="segmentry*")


def test_replayed_batch_overwrites_and_failed_batch_is_not_visible(spark, target):
    bucketed_table = BucketedTable(spark, target, spark.range(0).schema, ["id"])
    for batch_id, start in (0, 0), (1, 10), (1, 20):
        bucketed_table.add(batch_id, spark.range(start, start + 2))
    with pytest.raises(PySparkException):
        bucketed_table.add(
            2, spark.range(9).filter(raise_error(rand().cast("string")).isNull())
        )
    assert bucketed_table.last_number() == 1
    assert_same_rows(bucketed_table.read(), [(0,), (1,), (20,), (21,)])


def test_upsert_shuffles_only_batch_and_lookup_prunes_buckets(
    spark, table, large, settings
):
    settings({"spark.sql.shuffle.partitions": "13"})
    updates_df = table(SCHEMA, [(7, 1)])
    with recorded(spark) as metrics:
        large.upsert(1, updates_df)
        assert_same_rows(large.matching(updates_df), [(7, 1)])
        assert tuple(large.read().agg(count("*"), F.sum("v")).first()) == (200_000, 1)
    assert metrics.n_shuffled < 50
    assert len(large.matching(updates_df).inputFiles()) == 2
    assert "Exchange" not in get_physical_plan(large.read())


def test_bucket_is_rewritten_only_when_its_delta_is_large(spark, table, large):
    initial_files = set(large.read().inputFiles())
    for batch_id in range(1, 6):
        large.upsert(batch_id, table(SCHEMA, [(7, batch_id)]))
    assert initial_files < set(large.read().inputFiles())
    assert len(large.read().inputFiles()) <= 8 + 2
    single_bucket_df = spark.range(200_000).filter(
        "pmod(hash(id), 8) = pmod(hash(7L), 8)"
    )
    large.upsert(6, single_bucket_df.selectExpr("id AS k", "1 AS v"))
    files = set(large.read().inputFiles())
    assert (len(files), len(files & initial_files)) == (8, 7)
    n_rows, n_updated = large.read().agg(count("*"), F.sum("v")).first()
    assert (n_rows, n_updated) == (200_000, single_bucket_df.count())


def test_read_skips_existence_checks_for_earlier_batches(spark, target, monkeypatch):
    bucketed_table = BucketedTable(spark, target, spark.range(0).schema, ["id"])
    calls, contains = [], Folder.contains
    for batch_id in range(4):
        bucketed_table.add(batch_id, spark.range(batch_id, batch_id + 1))
    monkeypatch.setattr(
        Folder, "contains", lambda *args: calls.append(args) or contains(*args)
    )
    assert bucketed_table.read().count() == 4 and len(calls) == 1
