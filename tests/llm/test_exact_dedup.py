import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit

from segmentry.llm import exact_dedup
from segmentry.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from segmentry.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_values

LONG_PREFIX = "the same start " * 20_000

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            LONG_PREFIX + "a",
            LONG_PREFIX + "b",
            LONG_PREFIX + "a",
        ]
    ),
    *((100 + i, "a hot text" if i % 3 else f"text {i % 50}") for i in range(600)),
    *[
        (None, "a hot text"),
        (None, "no id"),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
    ],
]


def expected_dedup_rows(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for pos, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), pos == ids.index(keep_id), digest


@pytest.mark.parametrize("n_ranges", [1, 37])
@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_edge_cases_match_group_by_text(table, settings, n_ranges, keep, best):
    settings({"spark.sql.shuffle.partitions": n_ranges})
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, ROWS), "range", "content", "kept", "leads"
    )
    expected = list(expected_dedup_rows(ROWS, best))
    assert_same_rows(mark_exact_duplicates(docs, keep=keep), expected)
    deduped_df = drop_exact_duplicates(docs, keep=keep)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(collect_values(deduped_df, "doc_id")) == Counter(
        e[0] for e in expected if e[3]
    )


def test_hash_collisions_do_not_affect_results(table, monkeypatch):
    original_place = exact_dedup._place
    monkeypatch.setattr(
        exact_dedup, "_place", lambda content, doc_id: original_place(lit(b""), doc_id)
    )
    assert_same_rows(
        mark_exact_duplicates(table(DOCS_SCHEMA, ROWS)), expected_dedup_rows(ROWS, min)
    )


def test_hot_key_is_spread_across_ranges_in_one_shuffle(table):
    ranged_df = exact_dedup._assign_ranges(
        table(DOCS_SCHEMA, ROWS), exact_dedup.unchanged
    )
    runs_df = exact_dedup._sorted_runs(ranged_df, exact_dedup.unchanged, "smallest")
    assert max(Counter(collect_values(runs_df, "range")).values()) < len(ROWS) / 5
    assert (
        get_physical_plan(exact_dedup._summarize_runs(runs_df)).count(") Exchange") == 1
    )


def test_deduplicates_on_normalized_text_and_preserves_original(corpus):
    docs = corpus([" Hello\u00a0 World\n", "hello world", "hello, world"])
    assert set(
        collect_values(drop_exact_duplicates(docs, fold_case_and_space), "text")
    ) == {
        " Hello\u00a0 World\n",
        "hello, world",
    }


def test_empty_input(corpus):
    assert (
        mark_exact_duplicates(corpus([])).isEmpty()
        and drop_exact_duplicates(corpus([])).isEmpty()
    )


def test_sample_matches_reference_sql_without_python_udfs(
    spark, sample, scalable_plans
):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        assert_same_rows(
            exact_copies(spark, sample), conn.sql(EXACT_DUPLICATES_SQL).fetchall()
        )
