import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from segmentry.llm.lattice import Lattice
from segmentry.llm.queries import document_languages
from tests.llm.corpus import DOCS_SCHEMA, read_sample_rows, with_conflicting_columns
from tests.support import collect_rows, collect_values

LABELLED_SCHEMA = "lang string, text string"
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b" a",
    b"abab",
    "éa".encode(),
]
WORDS = ["ababab", "a", "béaba", "zzz"]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T.copy()


@pytest.fixture(scope="module")
def model(table, ranks_path):
    rows = [
        *[("en", "the weather is nice and the children are playing with their friends")]
        * 2,
        ("de", "das Wetter ist schön und die Kinder spielen mit ihren Freunden"),
        ("de", None),
        (None, "el tiempo es bueno"),
    ]
    return fit_language_model(
        with_conflicting_columns(table(LABELLED_SCHEMA, rows), "word", "n"), ranks_path
    )


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    expected = [
        sum(
            probabilities[path].prod(axis=0)
            for path in segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    actual = Lattice(PIECES).log_likelihoods(pa.array(WORDS), probabilities)
    np.testing.assert_allclose(actual, np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior(probabilities):
    probs = probabilities[:, 0]
    weights = np.array([3, 1, 2, 5])
    expected = np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights):
        paths = list(segmentations(f" {word}".encode()))
        for path in paths:
            np.add.at(
                expected,
                path,
                weight * probs[path].prod() / sum(probs[p].prod() for p in paths),
            )
    actual = Lattice(PIECES).expected_counts(pa.array(WORDS), weights, probs)
    np.testing.assert_allclose(actual, expected)


def test_long_word_is_scored_without_truncation(probabilities):
    [actual] = Lattice(PIECES).log_likelihoods(pa.array(["z" * 100_000]), probabilities)
    expected = np.log(probabilities[ord(" ")]) + 100_000 * np.log(
        probabilities[ord("z")]
    )
    np.testing.assert_allclose(actual, expected)


def test_edge_cases(table, model):
    german_with_english_prefix = (
        "the children " * 1_000 + "die Kinder spielen " * 50_000
    )
    cases = [
        *[(1, "Their friends are nice.", "en")] * 2,
        (None, "DIE KINDER UND DAS WETTER", "de"),
        (2, german_with_english_prefix, "de"),
        *((3, text, "und") for text in (None, "", "12 + 34 = ?", "\u0301")),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [case[:2] for case in cases]), "score", "found"
    )
    predictions_df = identify_languages(docs, model)
    assert collect_rows(predictions_df.select("doc_id", "text", "lang_pred")) == cases
    assert [round(score, 2) for score in collect_values(predictions_df, "score")] == [
        1
    ] * 4 + [0] * 4
    assert collect_rows(filter_by_language_score(docs, model)) == collect_rows(docs)[:4]
    assert identify_languages(table(DOCS_SCHEMA, []), model).isEmpty()


def test_ties_are_broken_alphabetically(table, corpus, ranks_path):
    tied_model = fit_language_model(
        table(LABELLED_SCHEMA, [("b", "same"), ("a", "same")]), ranks_path, 1
    )
    assert collect_rows(identify_languages(corpus(["same"]), tied_model)) == [
        (0, "same", "a", 0.5)
    ]


def test_empty_training_set_predicts_undetermined(table, corpus, ranks_path):
    empty_model = fit_language_model(table(LABELLED_SCHEMA, []), ranks_path, 1)
    assert collect_rows(identify_languages(corpus(["words"]), empty_model)) == [
        (0, "words", "und", 0.0)
    ]
    assert collect_rows(
        filter_by_language_score(corpus(["words", "123", None]), empty_model)
    ) == [(0, "words")]


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    outcomes = Counter()
    rows = document_languages(spark, sample).collect()
    for doc_id, held_out, predicted, score in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and not math.isnan(score)
        outcomes[predicted == labels[doc_id]] += held_out
    assert len(rows) == len(labels) and outcomes[True] > 0.98 * outcomes.total()
