"""Data skew tests: thousands of duplicate rows, with or without an id, must not overload one task."""

from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmentry.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from segmentry.llm.line_dedup import remove_repeated_chunks
from segmentry.llm.near_dedup import drop_near_duplicates
from segmentry.llm.packing import pack_pieces
from tests.event_log import recorded
from tests.llm.corpus import random_words
from tests.support import collect_rows

N_FILES, N_PER_FILE = 30, 100
N_REPEATS = N_FILES * N_PER_FILE
HOT_TEXT = "\n".join(" ".join(random_words(seed, 30)) for seed in (1, 2))
OTHER_ROWS = [
    (0, HOT_TEXT),
    *((i, " ".join(random_words(10 + i, 40))) for i in range(1, N_FILES)),
]


@pytest.fixture(params=[500, None])
def hot_id(request):
    return request.param


@pytest.fixture
def docs(spark, tmp_path, settings, no_broadcasts, hot_id):
    """Return a DataFrame with one file per partition, each containing duplicates and one other document."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": N_FILES,
        }
    )
    for doc_id, text in OTHER_ROWS:
        ids = [doc_id, *[hot_id] * N_PER_FILE]
        texts = [text, *[HOT_TEXT] * N_PER_FILE]
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}), tmp_path / f"{doc_id}.parquet"
        )
    return spark.read.parquet(str(tmp_path))


@contextmanager
def spread_over_tasks(spark):
    with recorded(spark) as metrics:
        yield
    assert 0 < metrics.most_received < N_REPEATS / 2


def test_exact_dedup_avoids_skew(spark, docs, hot_id):
    with spread_over_tasks(spark):
        marked_counts = Counter(
            collect_rows(
                mark_exact_duplicates(docs, keep="largest").drop("text_sha256")
            )
        )
        deduped_rows = collect_rows(drop_exact_duplicates(docs, keep="largest"))
    keep_id, group_size = hot_id or 0, N_REPEATS + 1
    expected = [(doc_id, doc_id, 1, True) for doc_id, _ in OTHER_ROWS[1:]]
    expected += [
        (doc_id, keep_id, group_size, doc_id == keep_id) for doc_id in (0, hot_id)
    ]
    expected += [(hot_id, keep_id, group_size, False)] * (N_REPEATS - 1)
    assert marked_counts == Counter(expected)
    assert Counter(deduped_rows) == Counter([(keep_id, HOT_TEXT), *OTHER_ROWS[1:]])


def test_identical_rows_deduplicate_to_one(docs, hot_id):
    duplicates_df = docs.filter(docs.doc_id.eqNullSafe(hot_id))
    assert collect_rows(drop_exact_duplicates(duplicates_df)) == [(hot_id, HOT_TEXT)]


def test_collecting_near_dedup_output_avoids_skew(spark, docs):
    deduped_df = drop_near_duplicates(docs)
    with spread_over_tasks(spark):
        assert sorted(collect_rows(deduped_df)) == OTHER_ROWS


def test_line_dedup_avoids_skew(spark, docs, hot_id):
    with spread_over_tasks(spark):
        deduped_rows = collect_rows(
            remove_repeated_chunks(docs).select("doc_id", "text")
        )
    assert Counter(deduped_rows) == Counter([*OTHER_ROWS, *[(hot_id, "")] * N_REPEATS])


def test_packing_avoids_skew(spark, docs):
    n_pieces = N_REPEATS + len(OTHER_ROWS)
    with spread_over_tasks(spark):
        pieces_df = docs.selectExpr("doc_id", "1024L AS length")
        packed_rows = pack_pieces(pieces_df, n_pieces, group_pieces=200).collect()
    assert (
        len({(row.sequence_id, row.offset) for row in packed_rows})
        == len(packed_rows)
        == n_pieces
    )
    assert {row.offset for row in packed_rows} == {0, 1024, 2048, 3072}
