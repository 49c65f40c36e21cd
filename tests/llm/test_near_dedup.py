import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import near_dedup
from segmentry.llm.alignment import banded_edit_distance, lcs_lower_bounds
from segmentry.llm.components import connected_components
from segmentry.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from segmentry.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bound,
    word_profile,
    hash_word_sequences,
)
from segmentry.llm.queries import near_duplicates
from tests.event_log import recorded
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edited,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_values

METHOD = OrderMinHash()


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    row = offsets
    for item in a:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (np.asarray(b) != item))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def roots_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    """Cluster texts by comparing all pairs. Texts must contain words and are numbered from 0."""
    words = hash_word_sequences(pa.array(texts))
    sketches = np.array([METHOD.sketch(doc_words) for doc_words in words])
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if np.count_nonzero(sketches[a] == sketches[b]) >= METHOD.min_agreements
        and 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    roots = roots_of(range(len(texts)), edges)
    sizes = Counter(roots.values())
    return [(node, root, sizes[root], node == root) for node, root in roots.items()]


def count_hash_collisions(a, b):
    """Count collisions between two texts in the first 64 LSH tables."""
    sketch_a, sketch_b = map(
        METHOD.sketch, hash_word_sequences(pa.array([" ".join(a), " ".join(b)]))
    )
    return np.count_nonzero(sketch_a[:64] == sketch_b[:64])


def substituted(words, n_edits, seed):
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"new{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_banded_distance_is_exact_within_limit_and_profile_lower_bound_holds():
    rng = random.Random(0)
    for _ in range(1_500):
        a, b = (rng.choices(range(3), k=rng.randint(0, 25)) for _ in "ab")
        distance = edit_distance(a, b)
        limit = rng.randint(0, 20)
        assert banded_edit_distance(a, b, limit) == (
            distance if distance <= limit else None
        )
        profiles = (word_profile(np.array(words, np.uint64)) for words in (a, b))
        assert edit_distance_lower_bound(*profiles, len(a) - len(b)) <= distance


def test_lcs_lower_bounds_never_exceed_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        a, *others = (rng.choices(range(4), k=rng.randint(0, 70)) for _ in range(4))
        bounds = lcs_lower_bounds(bytes(a), map(bytes, others))
        assert all(
            n <= edit_distance(a, b) for n, b in zip(bounds, others, strict=True)
        )
    assert [*lcs_lower_bounds(b"abcd", [b"abcd", b"axcd", b"dcba", b"abcdef"])] == [
        0,
        1,
        3,
        2,
    ]


def test_sketches_are_sensitive_to_word_order_and_repetition():
    a, b = random_words(1, 200), random_words(2, 200)
    assert (
        count_hash_collisions(a + b, a + b) == 64 and count_hash_collisions(a, b) == 0
    )
    assert 20 < count_hash_collisions(a + b, b + a) < 44
    assert count_hash_collisions(a * 2, a * 20) < 6


@pytest.mark.parametrize("n_words", [50, 300, 2_000])
def test_recall_at_five_percent_edit_rate(n_words):
    for seed in range(100):
        words = random_words(seed, n_words)
        assert count_hash_collisions(words, edited(words, n_words // 20, seed)) >= 8


@pytest.mark.parametrize("change", [substituted, edited])
@pytest.mark.parametrize("n_words", [5, 10, 20, 50, 65, 100, 500])
def test_candidate_recall_at_threshold_is_at_least_90_percent(n_words, change):
    n_candidates = 0
    for seed in range(300):
        words = random_words(seed, n_words)
        texts = [" ".join(words), " ".join(change(words, n_words // 5, seed))]
        sketch_a, sketch_b = map(METHOD.sketch, hash_word_sequences(pa.array(texts)))
        n_candidates += np.count_nonzero(sketch_a == sketch_b) >= METHOD.min_agreements
    assert n_candidates >= 270


def test_clusters_near_threshold_follow_edit_distance(corpus):
    cases, texts = product([20, 100, 200], [10, 15, 20, 25], range(40)), []
    similar_counts = Counter()
    matched_counts = Counter()
    for seed, (n_words, percent, _) in enumerate(cases):
        words = random_words(seed, n_words)
        texts += [words, substituted(words, n_words * percent // 100, seed)]
    clusters_df = cluster_near_duplicates(corpus(" ".join(words) for words in texts))
    cluster_ids = dict(clusters_df.select("doc_id", "class_id").collect())
    for i in range(0, len(texts), 2):
        n_words = len(texts[i])
        distance = edit_distance(texts[i], texts[i + 1])
        assert cluster_ids[i] == i
        if 5 * distance <= n_words:
            similar_counts[n_words, distance] += 1
            matched_counts[n_words, distance] += cluster_ids[i + 1] == i
        else:
            assert cluster_ids[i + 1] == i + 1
    assert len(similar_counts) == 9 and all(
        matched_counts[case] >= 0.9 * count for case, count in similar_counts.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(100, 299)), (5, 5)]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(70)] * 2
    expected = [
        pair for pair in roots_of(range(401), edges).items() if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(table("a bigint, b bigint", edges)), expected)
    partitioned_result = connected_components(
        table("a bigint, b bigint", edges), task_edges=50
    )
    assert_same_rows(partitioned_result, expected)


@pytest.mark.parametrize("heads_tried", [0, 2])
def test_large_buckets_match_brute_force(corpus, monkeypatch, heads_tried):
    monkeypatch.setattr(near_dedup, "_HEADS_TRIED", heads_tried)
    passage = random_words(1, 70)
    edit_chain = [random_words(2, 100)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], 6, step))
    texts = [
        *edit_chain,
        *(edited(random_words(3, 120), seed % 16, seed) for seed in range(120)),
        *(passage + random_words(100 + seed, 5 + seed % 40) for seed in range(80)),
        *(random_words(200 + seed, 60) for seed in range(20)),
    ]
    texts = random.Random(0).sample([" ".join(words) for words in texts], len(texts))
    clusters_df = cluster_near_duplicates(corpus(texts), block_nodes=7)
    assert_same_rows(clusters_df, brute_force_clusters(texts))


def test_texts_with_shared_passage_are_not_shuffled_once_per_lsh_table(
    spark, corpus, no_broadcasts
):
    passage = random_words(1, 150)
    texts = [
        " ".join(passage + random_words(100 + seed, 50 if seed else 0))
        for seed in range(300)
    ]
    with recorded(spark) as metrics:
        actual = cluster_near_duplicates(corpus(texts), block_nodes=16).collect()
    assert_same_rows(
        actual, [(doc_id, doc_id, 1, True) for doc_id in range(len(texts))]
    )
    assert metrics.shuffled_bytes < 30 * sum(map(len, texts))


@pytest.mark.parametrize("block_nodes", [5, 256])
def test_pooled_buckets_match_brute_force(corpus, no_broadcasts, block_nodes):
    passage = random_words(1, 100)
    texts = [passage + random_words(100 + seed, 2) for seed in range(20)]
    texts += [
        passage + edited(random_words(200 + seed // 3, 50), 4, seed)
        for seed in range(90)
    ]
    texts = [" ".join(words) for words in texts]
    expected = brute_force_clusters(texts)
    assert len({row[1] for row in expected}) == 31
    assert_same_rows(
        cluster_near_duplicates(corpus(texts), block_nodes=block_nodes), expected
    )


def test_edge_cases(table):
    long_doc = random_words(1, 60_000)
    first = random_words(2, 100)
    second = random_words(3, 100)
    cases = [
        *[
            (1, None, 1),
            (2, "", 1),
            (3, "?!", 3),
            (4, "Hi, there", 4),
            (5, "hi THERE!", 4),
        ],
        *[
            (None, "hi there", 4),
            (None, "no id", None),
            (6, "twice", 6),
            (6, "twice", 6),
        ],
        *[(7, " ".join(long_doc), 7), (8, " ".join(edited(long_doc, 900, 0)), 7)],
        (9, " ".join(long_doc[:40_000] + random_words(4, 20_000)), 9),
        *[(10, " ".join(first + second), 10), (11, " ".join(second + first), 11)],
    ]
    docs = table(DOCS_SCHEMA, [case[:2] for case in cases])
    docs = with_conflicting_columns(docs, "node", "kept", "repeat")
    actual = cluster_near_duplicates(docs).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(case[0], case[2]) for case in cases]
    )
    expected_ids = Counter({case[2] for case in cases})
    assert Counter(row.doc_id for row in actual if row.kept) == expected_ids
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.dtypes == docs.dtypes
        and Counter(collect_values(deduped_df, "doc_id")) == expected_ids
    )


def test_empty_input(corpus):
    assert cluster_near_duplicates(corpus([])).isEmpty()


def test_sample_matches_brute_force(spark, sample):
    ids, texts = zip(*sorted(read_sample_rows(sample, "documents", "doc_id", "text")))
    clusters = brute_force_clusters(texts)
    expected = [(ids[node], ids[root], *rest) for node, root, *rest in clusters]
    assert len({row[1] for row in expected}) < len(set(texts)) - 20
    assert_same_rows(near_duplicates(spark, sample), expected)
