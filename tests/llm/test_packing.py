import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from segmentry.llm import packing
from segmentry.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_documents,
    pack_pieces,
)
from segmentry.llm.queries import packed_pieces
from segmentry.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def expected_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), max_length)):
            piece_ids = ids[start : start + max_length]
            yield doc_id, piece_idx, start, len(piece_ids), piece_ids.tobytes()


def count_valid_sequences(placements, config):
    """Validate the offsets and capacity of (sequence, offset, length) rows and count the sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(map(tuple, placements)):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        usage = [sum(lengths), len(lengths), sum(n * n for n in lengths)]
        assert (usage <= config.limits).all()
    return len(sequences)


@pytest.mark.parametrize("choose_by", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("limits", [(100, 50, None), (100, 3, None), (100, 50, 3_000)])
def test_best_fit_respects_limits_and_is_near_optimal(limits, choose_by):
    config = PackingConfig(*limits, weights=(1, 1, 1), choose_by=choose_by)
    lengths = np.random.default_rng(0).integers(1, 51, 600)
    n_sequences = count_valid_sequences(
        zip(*pack_best_fit(lengths, config), lengths), config
    )
    lower_bound = max([lengths.sum(), len(lengths), lengths @ lengths] / config.limits)
    assert n_sequences <= 1.25 * lower_bound


def test_weights_select_among_feasible_sequences():
    # The length-2 piece fits in (70), which has less attention budget left, or (40, 35), which has fewer tokens left.
    lengths = np.array([70, 40, 35, 2])
    for choose_by in ("residual_norm", "dot_product"):
        for weights, expected in ((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0):
            sequence_ids, _ = pack_best_fit(
                lengths, PackingConfig(100, 4, None, weights, choose_by)
            )
            assert sequence_ids.tolist() == [0, 1, 1, expected]


def test_ties_use_earliest_sequence_and_invalid_inputs_raise():
    assert pack_best_fit(np.array([6, 6, 3]), PackingConfig(10))[0].tolist() == [
        0,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="1 to 5 tokens"):
        pack_best_fit(np.array([6]), PackingConfig(10, attention=35))
    with pytest.raises(ValueError, match="positive"):
        PackingConfig(documents=0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_match_reference_tokenizer(table, name):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, " ".join(random_words(1, 20_000))]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows), "ids", "length", "piece")
    path = resolve_tokenizer_path(name)
    assert_same_rows(
        tokenize_into_pieces(docs, path, 1, 64), expected_pieces(rows, path, 64)
    )


def test_cached_and_evicted_words_encode_identically(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 20_000)
    encoder = packing._Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for seeds in [0, 1], [1, 0], [], [2, 1], range(3, 30), [0, 29, 2], [2]:
        texts = ["", *(" ".join(random_words(seed, 100)) for seed in seeds)]
        expected = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        assert encoder.encode(pa.array(texts)) == [
            np.array(i, "<u4").tobytes() for i in expected
        ]


def test_assembled_sequences_contain_each_piece_at_its_offset(corpus, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 3 * seed)) for seed in range(40)),
    ]
    packed_df = pack_documents(corpus(texts), tokenizer_path, 1, PackingConfig(128, 4))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_sequence_ids_do_not_collide_across_groups_with_duplicate_pieces(spark):
    pieces_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 7, id * 37 % 90 + 1) AS length"
    )
    pieces_df = with_conflicting_columns(pieces_df, "task", "offset", "sequence_id")
    packed_df = pack_pieces(pieces_df, 3_000, PackingConfig(100), group_pieces=200)
    rows = packed_df.select("sequence_id", "offset", "length").collect()
    assert len(rows) == 3_000 and packed_df.columns == pieces_df.columns
    count_valid_sequences(rows, PackingConfig(100))


def test_empty_input(corpus, tokenizer_path):
    assert pack_documents(corpus([]), tokenizer_path, 1).isEmpty()


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample, tokenizer_path):
    rows = packed_pieces(spark, sample).collect()
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    pieces = expected_pieces(docs, tokenizer_path, 4096)
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    lower_bound = math.ceil(sum(row.length for row in rows) / 4096)
    assert count_valid_sequences(placements, PackingConfig()) <= lower_bound + 1
