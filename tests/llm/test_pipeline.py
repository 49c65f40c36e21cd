"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from corpus_pipeline import PIPELINE_STAGES, run_pipeline
from segmentry.sources.scratch import materialize
from tests.llm.corpus import edited, random_words, with_conflicting_columns
from tests.support import collect_values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, table):
    original_words = random_words(1, 200)
    duplicate_text = " ".join(random_words(2, 80))
    texts = [
        *(None, "", "123 456"),
        *(duplicate_text, duplicate_text),
        *(" ".join(original_words), " ".join(edited(original_words, 4, 0))),
        "write to someone@example.org",
        " ".join(random_words(3, 9_000)),
    ]
    rows = [(i, text, "en", None, None) for i, text in enumerate(texts)]
    rows += [(9, "said twice", None, "web", 10)] * 2 + [
        (None, "without an id", "en", "web", 13)
    ]
    docs = input_df = with_conflicting_columns(
        table(DOCUMENTS_SCHEMA, rows), "score", "spans", "ids", "kept"
    )
    expected = [
        [3, 4, 5, 6, 7, 8, 9, 9],
        [4, 5, 6, 7, 8, 9],
        [4, 5, 7, 8, 9],
        [4, 5, 7, 8, 9],
    ]
    for (_, stage), ids in zip(PIPELINE_STAGES[:-1], expected, strict=True):
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        assert collect_values(docs.orderBy("doc_id"), "doc_id") == [None, *ids]
    redacted_row = docs.where("doc_id = 7").first()
    assert redacted_row.text.endswith("[EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    piece_doc_ids = collect_values(
        PIPELINE_STAGES[-1][1](spark, docs, "unused"), "doc_id"
    )
    assert set(piece_doc_ids) == {None, *expected[-1]} and piece_doc_ids.count(8) > 1


def test_empty_input(spark, table, tmp_path):
    schema = to_arrow_schema(table(DOCUMENTS_SCHEMA, []).schema)
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    packed_df = run_pipeline(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
