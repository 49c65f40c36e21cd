import random
import re

import pytest
from pyspark.sql.functions import col, lit, sequence, size

from segmentry.llm import line_dedup
from segmentry.llm.line_dedup import ChunkingConfig, line_chunks, remove_repeated_chunks
from segmentry.llm.queries import texts_without_repeats
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_values


def random_lines(seed, count):
    return [" ".join(random_words(1_000_000 * seed + i, 8)) for i in range(count)]


def collect_chunks(docs, chunking=ChunkingConfig()):
    return docs.select("doc_id", line_chunks(col("text"), chunking)).collect()


def brute_force_line_dedup(docs, min_lines=2, min_bytes=50):
    """Compute the expected rows by extending a match from every earlier occurrence of each line."""
    occurrences, expected = {}, []
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        for start, line in enumerate(lines):
            for other_lines, other_start in occurrences.setdefault(line, []):
                passage = []
                for a, b in zip(
                    lines[start:],
                    other_lines[other_start : start if other_lines is lines else None],
                ):
                    if a != b:
                        break
                    passage.append(a)
                if (
                    len(passage) >= min_lines
                    and len("\n".join(passage).encode()) >= min_bytes
                ):
                    removed.update(range(start, start + len(passage)))
            occurrences[line].append((lines, start))
        span_starts, span_ends = (
            sorted(n for n in removed if n + step not in removed) for step in (-1, 1)
        )
        removed_spans = [
            (first, last - first + 1) for first, last in zip(span_starts, span_ends)
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected.append((doc_id, deduped_text, len(removed), removed_spans))
    return expected


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(min_lines=3)])
def test_chunks_cover_text_and_are_shift_invariant(corpus, chunking):
    passage = random_lines(0, 200)
    texts = [
        "\n".join(random_lines(1, shift) + passage + random_lines(2, shift))
        for shift in (0, 1, 5)
    ]
    contents = []
    for (_, chunks), text in zip(collect_chunks(corpus(texts), chunking), texts):
        covered = (
            enumerate(chunk.content.split("\n"), chunk.first_line) for chunk in chunks
        )
        assert sorted(set().union(*covered)) == list(enumerate(text.split("\n")))
        assert min(chunk.n_lines for chunk in chunks) >= chunking.min_lines
        contents.append([chunk.content for chunk in chunks])
    assert len(contents[0]) > 30
    assert set(contents[0]) <= set(contents[1]) & set(contents[2])


def test_duplicate_passage_is_kept_only_in_first_document(corpus):
    passage = random_lines(0, 60)
    unique_lines = [
        (random_lines(2 * i + 1, i % 7), random_lines(2 * i + 2, 4)) for i in range(150)
    ]
    result = remove_repeated_chunks(
        corpus("\n".join(a + passage + b) for a, b in unique_lines)
    )
    for row in result.collect():
        kept_lines = row.text.split("\n")
        assert [line for line in kept_lines if line not in passage] == sum(
            unique_lines[row.doc_id], []
        )
        assert row.n_removed_lines == 60 - len(set(kept_lines) & set(passage))
        assert row.n_removed_lines == (0 if row.doc_id == 0 else 60)


def test_short_duplicate_passages_are_fully_removed_in_any_context(corpus):
    texts, expected = [], []
    for n_lines in range(2, 6):
        passage = [" ".join(random_words(10 * n_lines + i, 30)) for i in range(n_lines)]
        for copy_idx in range(17):
            doc_id = len(texts)
            before = random_lines(2 * doc_id + 1, copy_idx % 4)
            after = random_lines(2 * doc_id + 2, copy_idx // 4)
            texts.append("\n".join(before + passage + after))
            deduped_row = (
                doc_id,
                "\n".join(before + after),
                n_lines,
                [(len(before), n_lines)],
            )
            expected.append(deduped_row if copy_idx else (doc_id, texts[-1], 0, []))
    assert_same_rows(remove_repeated_chunks(corpus(texts)), expected)


@pytest.mark.parametrize("least", [{}, {"min_lines": 3, "min_bytes": 20}])
def test_short_blank_and_periodic_lines_match_brute_force(corpus, least):
    rng = random.Random(0)
    line_pool = ["", "a", "bb", "c" * 24, "é" * 12, "d" * 25, "e" * 48, "f" * 70]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(150)
    ]
    texts += [
        "\n" * 130,
        *("\n".join(random_lines(count, 1) * count) for count in range(2, 8)),
    ]
    result = remove_repeated_chunks(corpus(texts), ChunkingConfig(**least))
    assert_same_rows(result, brute_force_line_dedup(enumerate(texts), **least))


def test_edge_cases(table):
    text = "\n".join(random_lines(1, 9))
    long_text = "\n".join(random_lines(2, 10_000) * 2)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, "Yes.\nNo."),
        (51, "Yes.\nNo."),
    ]
    rows = [
        *unchanged_rows,
        (None, text),
        (70, text),
        (70, text),
        (71, text),
        (80, long_text),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "removed", "content", "numbers"
    )
    *short_rows, long_row = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    expected = [
        (i, doc_text or "", 0)
        for i, doc_text in [*unchanged_rows, (70, text), (70, text)]
    ]
    assert_same_rows(
        [row[:3] for row in short_rows], [*expected, (None, "", 9), (71, "", 9)]
    )
    assert long_row.n_removed_lines == 10_000
    assert long_row.text == "\n".join(random_lines(2, 10_000))
    assert remove_repeated_chunks(table(DOCS_SCHEMA, [])).isEmpty()


def test_hash_collisions_do_not_affect_results(corpus, monkeypatch):
    def mark_all_as_candidates(texts, chunks):
        return texts.select(
            "row_key", sequence(lit(0), size(chunks) - 1).alias("numbers")
        )

    monkeypatch.setattr(line_dedup, "_suspects", mark_all_as_candidates)
    docs = corpus("\n".join(random_lines(seed, 10)) for seed in (1, 2, 1))
    result = remove_repeated_chunks(docs).orderBy("doc_id")
    assert collect_values(result, "n_removed_lines") == [0, 0, 10]


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_line_dedup(
        read_sample_rows(sample, "documents", "doc_id", "text")
    )
    assert sum(row[2] for row in expected) > 100
    result = texts_without_repeats(spark, sample)
    assert_same_rows(result, expected)
    assert re.search(r"ReusedExchange .*\nOutput .*text#", get_physical_plan(result))
