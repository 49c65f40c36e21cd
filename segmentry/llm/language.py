"""Language identification with unigram models that are marginalised over segmentations.

Each language has its own distribution over the subword pieces of a shared, published vocabulary. A
text is split into words (lowercase runs of letters, each prefixed with a space), and its likelihood
is the sum over all segmentations into pieces. Pieces never cross word boundaries, so that sum
factorises over the words. The probabilities are fitted by expectation-maximisation (EM) on the word
counts of all labelled texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from segmentry.llm.documents import unpack_row, pack_row, text_or_empty
from segmentry.llm.lattice import Lattice
from segmentry.llm.vocabularies import read_ranks
from segmentry.llm.words import LETTERS, split_words
from segmentry.llm.workers import Batches, map_batches, prepare_workers, slice_batches
from segmentry.sources.scratch import materialize

UNDETERMINED = "und"

# Fraction of each language's probability mass that is spread uniformly, to cover unseen pieces.
_SMOOTHING_WEIGHT = 1e-3

_PIECE_COUNTS_SCHEMA = "language int, piece int, n double"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their document priors, and a pieces-by-languages probability matrix."""

    languages: tuple[str, ...]
    priors: np.ndarray
    probabilities: np.ndarray
    lattice: Lattice

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = split_words(texts, LETTERS)
            text_ids = words.text_numbers
            word_log_probs = self.lattice.log_likelihoods(
                words.distinct, self.probabilities
            )
            text_log_probs = [
                np.bincount(text_ids, col.take(words.codes), len(texts))
                for col in word_log_probs.T
            ]
            log_joint = np.transpose(text_log_probs) + np.log(self.priors)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_ids = np.where(has_letter, log_joint.argmax(axis=1), label_ids)
            scores = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    ranks_path: str,
    n_passes: int = 3,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row whose ``lang`` is not null.

    The vocabulary is read from a byte-level rank file. Null text is treated as empty, and duplicate
    rows are each counted. If no row is labelled, the model has no languages. The model is broadcast
    with one probability per language and piece, so exceeding ``max_languages`` raises an error.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts = texts.filter("lang IS NOT NULL")
    doc_counts = dict(
        texts.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    lattice = Lattice(list(read_ranks(ranks_path)))
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    uniform_probs = np.full((lattice.n_pieces, len(doc_counts)), 1 / lattice.n_pieces)
    model = LanguageModel(tuple(doc_counts), priors, uniform_probs, lattice)

    word_counts = materialize(
        map_batches(texts, _count_words, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    for _ in range(n_passes):
        model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken by language name. All rows and columns are preserved, except that
    existing columns with the output names are replaced.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("language string, score double")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in slice_batches(batches, "text"):
            yield broadcast_model.value.predict(batch["text"])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    prediction = predict.asNondeterministic()(text_or_empty())
    scored = docs.select(pack_row(), prediction.alias("found"))
    return unpack_row(
        scored, lang_pred=F.col("found.language"), score=F.col("found.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability above ``min_score``.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\pL"))
    scored = identify_languages(docs.select(pack_row(), "text"), model)
    return unpack_row(scored.filter(F.col("score") > min_score))


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], language)), LETTERS
            )
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.distinct,
                    "n": counts,
                }
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting one expected count per language and piece to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    piece_counts = (
        map_batches(
            word_counts, partial(_count_pieces, broadcast_model), _PIECE_COUNTS_SCHEMA
        )
        .groupBy("language", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.probabilities)
    counts[piece_counts["piece"].to_numpy(), piece_counts["language"].to_numpy()] = (
        piece_counts["n"].to_numpy()
    )
    counts += np.maximum(_SMOOTHING_WEIGHT * counts.sum(axis=0), 1) / len(counts)
    return replace(model, probabilities=counts / counts.sum(axis=0))


def _count_pieces(shared: Broadcast, batches: Batches) -> Batches:
    model: LanguageModel = shared.value
    totals = defaultdict(float)
    for batch in batches:
        for language in batch["lang"].unique():
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            language_id = model.languages.index(language.as_py())
            totals[language_id] += model.lattice.expected_counts(
                language_rows["word"],
                language_rows["n"].to_numpy(),
                model.probabilities[:, language_id].copy(),
            )
    for language_id, counts in totals.items():
        piece_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(piece_ids, language_id),
                "piece": piece_ids,
                "n": counts[piece_ids],
            }
        )
