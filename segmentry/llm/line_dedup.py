"""Deduplication of multi-line passages, detected through overlapping chunks.

A sliding window over a text's lines produces the shortest removable chunk that starts at each line
and the shortest that ends there; most chunks are just pairs of adjacent lines. A chunk depends only
on its own lines, so a passage yields the same chunks wherever it appears, and the overlapping
matches cover it from start to end. Hashes select the candidate duplicates, which are then verified
byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from segmentry.llm.arrays import let_bind
from segmentry.llm.documents import has_skewed_id, row_key, select_id_and_text
from segmentry.llm.salting import salted_join, with_group_totals
from segmentry.sources.scratch import materialize


@dataclass(frozen=True, kw_only=True)
class ChunkingConfig:
    """The minimum size of a removable passage: ``min_lines`` lines and ``min_bytes`` bytes.

    Newlines inside the passage count as bytes. Smaller passages repeat by chance and are kept.
    """

    min_lines: int = 2
    min_bytes: int = 50

    def __post_init__(self) -> None:
        if self.min_lines < 2:
            raise ValueError(f"A chunk has 2 or more lines: {self}")


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove, in full, every multi-line passage that already occurs earlier in the corpus.

    For every row, returns ``doc_id``, the remaining ``text``, ``n_removed_lines`` and ``removed``,
    which holds the zero-based ``first_line`` and ``n_lines`` of each contiguous span of removed
    lines. Occurrences are ordered by id (nulls last) and then by line; one that overlaps the first
    occurrence is not a duplicate. Null text is treated as empty, and single-line texts are kept
    regardless of length. Rows with the same id and text count as one document and get the same
    result. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("row_key", row_key())
    if has_skewed_id(docs):
        texts = materialize(texts.withColumn("number", monotonically_increasing_id()))
        duplicate_spans = _find_duplicate_spans(
            texts.drop("number").distinct(), chunking
        )
        with_spans = salted_join(texts, duplicate_spans, ["row_key"], "number", "left")
    else:
        # Both joins shuffle the texts on the same key, so Spark reuses the exchange.
        with_spans = texts.join(
            _find_duplicate_spans(texts, chunking).hint("shuffle_hash"),
            "row_key",
            "left",
        )
    removed = coalesce("removed", array())
    return with_spans.select(
        "doc_id",
        _remove_lines(col("text"), col("removed")).alias("text"),
        aggregate(removed, lit(0), lambda acc, span: acc + span.n_lines).alias(
            "n_removed_lines"
        ),
        removed.alias("removed"),
    )


def line_chunks(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Split a text into overlapping chunks with ``first_line``, ``n_lines`` and ``content``."""

    def build_chunks(lines: Column) -> Column:
        def add_content(span: Column) -> Column:
            chunk_lines = transform(_line_numbers(span), lambda line: lines[line])
            return span.withField("content", array_join(chunk_lines, "\n"))

        line_sizes = transform(lines, lambda line: octet_length(line) + 1)
        return transform(
            let_bind(line_sizes, lambda sizes: _chunk_spans(sizes, chunking)),
            add_content,
        )

    return let_bind(split(text, "\n"), build_chunks)


def _chunk_spans(line_sizes: Column, chunking: ChunkingConfig) -> Column:
    """Return the shortest removable spans that start or end at each line, without duplicates."""

    def build_spans(forward_lengths: Column) -> Column:
        backward_lengths = let_bind(
            reverse(line_sizes), lambda sizes: _min_chunk_lines(sizes, chunking)
        )
        forward_spans = transform(forward_lengths, lambda n, line: _span(line, n))
        backward_spans = transform(
            reverse(backward_lengths), lambda n, line: _span(line + 1 - n, n)
        )
        return concat(
            F.filter(forward_spans, lambda span: span.n_lines.isNotNull()),
            F.filter(
                backward_spans,
                lambda span: span.n_lines != get(forward_lengths, span.first_line),
            ),
        )

    return let_bind(_min_chunk_lines(line_sizes, chunking), build_spans)


def _min_chunk_lines(line_sizes: Column, chunking: ChunkingConfig) -> Column:
    """Return the line count of the shortest chunk starting at each line, or null if none fits.

    Each of the ``line_sizes`` includes a trailing newline, which a chunk's last line does not have.
    """
    max_lines = max(chunking.min_lines, chunking.min_bytes + 1)

    def make_state(n_lines: Column, n_bytes: Column) -> Column:
        return struct(n_lines.alias("n_lines"), n_bytes.alias("n_bytes"))

    def meets_minimum(acc: Column) -> Column:
        return (acc.n_lines >= chunking.min_lines) & (acc.n_bytes > chunking.min_bytes)

    def add_line(acc: Column, line: Column) -> Column:
        extended = make_state(acc.n_lines + 1, acc.n_bytes + line_sizes[line])
        return when(meets_minimum(acc), acc).otherwise(extended)

    def count_lines_from(_: Column, first_line: Column) -> Column:
        initial_bytes = sum(
            get(line_sizes, first_line + offset) for offset in range(chunking.min_lines)
        )
        lookahead = sequence(
            first_line, least(first_line + max_lines, size(line_sizes)) - 1
        )
        lines_needed = aggregate(
            lookahead,
            make_state(lit(0), lit(0)),
            add_line,
            lambda acc: when(meets_minimum(acc), acc.n_lines),
        )
        return when(initial_bytes > chunking.min_bytes, chunking.min_lines).otherwise(
            lines_needed
        )

    return transform(line_sizes, count_lines_from)


def _span(first_line: Column, n_lines: Column) -> Column:
    return struct(first_line.alias("first_line"), n_lines.alias("n_lines"))


def _line_numbers(span: Column) -> Column:
    return sequence(span.first_line, span.first_line + span.n_lines - 1)


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in line order."""

    def group_consecutive(lines: Column) -> Column:
        def find_endpoints(step: int) -> Column:
            return F.filter(
                lines, lambda line, i: ~get(lines, i + step).eqNullSafe(line + step)
            )

        return zip_with(
            find_endpoints(-1),
            find_endpoints(1),
            lambda first, last: _span(first, last - first + 1),
        )

    return let_bind(
        sort_array(array_distinct(flatten(transform(spans, _line_numbers)))),
        group_consecutive,
    )


def _find_duplicate_spans(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the merged spans of chunks whose content occurs earlier, per affected document."""
    chunks = line_chunks(col("text"), chunking)
    candidates = texts.join(_suspects(texts, chunks).hint("shuffle_hash"), "row_key")
    candidate_chunks = let_bind(
        chunks, lambda doc_chunks: transform("numbers", lambda i: doc_chunks[i])
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "first_line", "row_key")
    occurrences = candidates.select("row_key", "doc_id", inline(candidate_chunks))
    occurrences = occurrences.withColumn("place", sort_key)
    return (
        with_group_totals(
            occurrences, ["content"], "place", F.min("place").alias("first_place")
        )
        .filter(
            "row_key != first_place.row_key OR first_line >= first_place.first_line + n_lines"
        )
        .groupBy("row_key")
        .agg(collect_set(struct("first_line", "n_lines")).alias("repeats"))
        .select("row_key", _merged(col("repeats")).alias("removed"))
    )


def _suspects(texts: DataFrame, chunks: Column) -> DataFrame:
    """Return the indices of chunks whose hash occurs more than once, per affected document."""
    chunk_hashes = transform(chunks, lambda chunk: xxhash64(chunk.content))
    hashes = materialize(
        texts.select("row_key", posexplode(chunk_hashes).alias("number", "hash"))
    )
    duplicate_hashes = with_group_totals(
        hashes, ["hash"], "row_key", count("*").alias("n"), having=col("n") > 1
    )
    return materialize(
        duplicate_hashes.groupBy("row_key").agg(collect_set("number").alias("numbers"))
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        all_indices = sequence(lit(0), size(lines) - 1)
        remaining_indices = array_except(
            all_indices, flatten(transform(removed, _line_numbers))
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(removed.isNull(), text).otherwise(
        let_bind(split(text, "\n"), join_remaining_lines)
    )
