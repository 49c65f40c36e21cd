from collections import Counter
from pathlib import Path

import pytest

from segmentry.llm.queries import N_SHARDS, sharded_documents
from segmentry.llm.sharding import (
    MAX_SLOTS,
    assign_shards,
    build_slot_table,
    write_shards,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)


@pytest.mark.parametrize("n_shards", [1, 7, 64, 1009])
def test_slots_are_balanced_across_shards(n_shards):
    slot_counts = Counter(build_slot_table(range(n_shards), 1009))
    assert set(slot_counts) == set(range(n_shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(range(50))
    after = build_slot_table(set(range(50)) - {17})
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )
    assert build_slot_table(reversed(range(50))) == before


@pytest.mark.parametrize(
    "n_shards, n_slots", [(3, 100), (0, 101), (102, 101), (3, 2 * MAX_SLOTS)]
)
def test_rejects_invalid_shard_or_slot_counts(n_shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(range(n_shards), n_slots)


def test_edge_cases_are_sharded_by_key_only(table):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (99, "twice"),
        (99, "twice"),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows), "slot", "SHARD")
    sharded_df = assign_shards(docs, range(5), n_slots=101)
    slot_table = build_slot_table(range(5), 101)
    assert sharded_df.columns == docs.columns
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert all(
        shard == slot_table[slot]
        for slot, shard in sharded_df.select("slot", "shard").collect()
    )
    string_key_df = assign_shards(
        docs.selectExpr("string(doc_id) AS name"), range(5), "name", 101
    )
    assert collect_values(string_key_df, "slot") == collect_values(sharded_df, "slot")
    assert len(set(collect_rows(sharded_df.select("doc_id", "slot")))) == len(
        dict(rows)
    )
    assert assign_shards(table(DOCS_SCHEMA, []), range(5), n_slots=101).isEmpty()


def test_sample_is_balanced_without_shuffle_and_written_partitioned_by_shard(
    spark, sample, target
):
    sharded_df = sharded_documents(spark, sample)
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    assert all(
        4 < size < 32 for size in Counter(collect_values(sharded_df, "shard")).values()
    )
    assert_same_rows(write_shards(sharded_df, target), collect_rows(sharded_df))
    assert len(list(Path(target).glob("*/shard=*"))) == N_SHARDS
