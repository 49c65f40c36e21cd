"""Near-duplicate clustering: Order MinHash candidate pairs, verified by banded alignment.

Two texts match if they pass both ``OrderMinHash`` tests, and a cluster is a connected component
of the match graph. The result reflects every match, but only a few pairs need to be compared:

1. Texts with identical word sequences are collapsed into one node.
2. Nodes with the same key in a hash table share a bucket. If a match requires several agreements,
   each node can skip its largest buckets and still share a smaller one with each of its matches.
3. A bucket's head is its most central node, the one with the largest total bucket size. Each node
   is aligned with its two most frequent bucket heads. This connects even a very large group of
   near duplicates around their source text, at a cost linear in the group's size.
4. Overlapping buckets that still span several clusters are pooled by head, so that similar but
   non-matching texts are compared once rather than once per table.
5. Pools are split into tiles of bounded size. Each tile compares sketches across clusters and then
   aligns outlines, using hashes truncated to one byte per table and per word. Truncation can only
   overestimate agreement and underestimate distance, so a tile emits every new match, and its only
   false positives are near matches.

Texts are shuffled once, and word hashes are kept for alignment only for nodes that share buckets.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from segmentry.llm.alignment import lcs_lower_bounds
from segmentry.llm.components import connected_components
from segmentry.llm.documents import (
    has_skewed_id,
    unpack_row,
    row_key,
    select_id_and_text,
    pack_row,
)
from segmentry.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bound,
    word_profile,
    hash_word_sequences,
)
from segmentry.llm.salting import salted_join, with_group_totals
from segmentry.llm.shuffles import releasing_shuffles
from segmentry.llm.workers import Batches, map_batches, slice_batches
from segmentry.operators.joins import join_lookup
from segmentry.sources.scratch import materialize

NODES_PER_BLOCK = 256

# For longer texts, the LCS prefilter costs about as much as the alignment it might avoid.
_PREFILTER_WORDS = 4_096

_HEADS_TRIED = 2
_PAIRS_SCHEMA = "a bigint, b bigint"
_SKETCH_SCHEMA = "row_key string, doc_id bigint, digest binary, keys array<bigint>"
_FEATURES_SCHEMA = (
    "node bigint, sketch binary, words binary, short_sketch binary, outline binary"
)


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every input row.

    ``class_id`` is the smallest id in the row's cluster. Exactly one row per cluster is kept: the
    one with the smallest id, nulls last. Texts of any length are compared in full, ignoring case
    and punctuation. Texts without words match only identical texts, with null treated as empty.
    Duplicate rows are all counted, and other columns are ignored.
    ``block_nodes`` bounds the work per tile and does not affect the result.
    """
    with releasing_shuffles(docs.sparkSession):
        return _assign_clusters(docs, method, block_nodes, has_skewed_id(docs)).drop(
            "row_key"
        )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all columns unchanged."""
    with releasing_shuffles(docs.sparkSession):
        is_skewed = has_skewed_id(docs)
        clusters = _assign_clusters(docs, method, NODES_PER_BLOCK, is_skewed)
        kept_keys = materialize(clusters.filter("kept").select("row_key"))
    rows = docs.select(pack_row(), row_key().alias("row_key"))
    return unpack_row(_fetch_rows_by_key(rows, kept_keys, is_skewed))


def _fetch_rows_by_key(rows: DataFrame, keys: DataFrame, is_skewed: bool) -> DataFrame:
    """Return one row for each ``row_key`` in ``keys``, using a single shuffle.

    If ``is_skewed`` is set, each task deduplicates its own rows first, at the cost of a sort.
    """
    if is_skewed:
        return rows.dropDuplicates(["row_key"]).join(
            keys.hint("shuffle_hash"), "row_key"
        )
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    matched = rows.join(keys.hint("shuffle_hash"), "row_key")
    return (
        matched.withColumn("repeat", row_num)
        .filter("repeat = 1")
        .drop("row_key", "repeat")
    )


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, block_nodes: int, is_skewed: bool
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("row_key", row_key())
    sketched = map_batches(texts, partial(_sketch_batches, method), _SKETCH_SCHEMA)
    rows = materialize(sketched.withColumn("number", monotonically_increasing_id()))
    node_id = F.min("number").alias("node")
    members = with_group_totals(rows.drop("keys"), ["digest"], "number", node_id)
    members = materialize(members.drop("digest"))

    nodes = members.filter("number = node").select("node", "row_key")
    candidates = materialize(nodes.join(_find_shared_buckets(rows, method), "node"))
    candidate_texts = _fetch_rows_by_key(
        texts.drop("doc_id"), candidates.select("row_key", "node"), is_skewed
    )
    features = materialize(
        map_batches(
            candidate_texts, partial(_extract_features, method), _FEATURES_SCHEMA
        )
    )

    node_buckets = materialize(_with_bucket_heads(candidates))
    roots = connected_components(
        _verify_pairs(_head_candidate_pairs(node_buckets), features, method)
    )
    remaining_pairs = _cross_cluster_candidate_pairs(
        _with_root(node_buckets, roots), features, method, block_nodes
    )
    new_edges = materialize(_verify_pairs(remaining_pairs, features, method))
    if not new_edges.isEmpty():
        roots = connected_components(roots.union(new_edges))

    clustered = _with_root(members, roots)
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key", "number")
    aggs = F.min(sort_key).alias("first"), count("*").alias("class_size")
    return with_group_totals(clustered, ["root"], "number", *aggs).selectExpr(
        *("doc_id", "first.doc_id AS class_id", "class_size"),
        *("number = first.number AS kept", "row_key"),
    )


def _find_shared_buckets(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the rows that share enough buckets to match, with their ``buckets``, smallest first.

    This applies prefix filtering: if two rows share ``min_agreements`` buckets, the smallest of
    them cannot be among the last ``min_agreements - 1`` of either row, so those are dropped.
    """
    keys = rows.select(col("number").alias("node"), explode("keys").alias("key"))
    size = count("*").alias("size")
    shared_keys = with_group_totals(keys, ["key"], "node", size, having=col("size") > 1)
    sorted_buckets = sort_array(collect_list(struct("size", "key")))
    prefix_length = F.size("buckets") - (method.min_agreements - 1)
    return (
        shared_keys.groupBy("node")
        .agg(sorted_buckets.alias("buckets"), F.sum("size").alias("centrality"))
        .filter(prefix_length > 0)
        .withColumn("buckets", F.slice("buckets", 1, prefix_length))
    )


def _with_bucket_heads(candidates: DataFrame) -> DataFrame:
    """Return each node with the ``key``, ``size`` and ``head`` of its non-singleton ``buckets``."""
    entries = candidates.select(
        "node", "centrality", explode("buckets.key").alias("key")
    )
    aggs = F.max(struct("centrality", "node")).alias("head"), count("*").alias("size")
    return (
        with_group_totals(entries, ["key"], "node", *aggs, having=col("size") > 1)
        .groupBy("node")
        .agg(collect_list(struct("key", "size", "head")).alias("buckets"))
    )


def _head_candidate_pairs(node_buckets: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket heads, excluding itself."""

    def with_frequency(head: Column) -> Column:
        return struct(
            F.size(F.filter("heads", lambda other: other == head)), head.alias("head")
        )

    heads = F.filter("buckets.head", lambda head: head["node"] != col("node"))
    ranked = sort_array(transform(array_distinct("heads"), with_frequency), asc=False)
    return node_buckets.select(col("node").alias("a"), heads.alias("heads")).select(
        "a", explode(F.slice(ranked["head"]["node"], 1, _HEADS_TRIED)).alias("b")
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, roots, ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _cross_cluster_candidate_pairs(
    node_buckets: DataFrame, features: DataFrame, method: OrderMinHash, block_nodes: int
) -> DataFrame:
    """Return distinct cross-cluster pairs that share a pool and pass the sketch and outline tests."""
    in_main = col("root") == col("pool.main_root")
    n_main = col("pool.main_blocks")
    n_other = col("pool.other_blocks")
    node_hash = F.hash("node")
    block = when(in_main, n_other + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_other)
    )
    n_partners = when(in_main, n_other).otherwise(n_other + n_main)
    tile_assignments = (
        _assign_pools(node_buckets, block_nodes)
        .groupBy("node")
        .agg(
            F.min("root").alias("root"),
            sort_array(collect_set("pool"), False).alias("pools"),
        )
        .join(features.select("node", "short_sketch", "outline"), "node")
        .select("*", posexplode("pools").alias("place", "pool"))
        .withColumns({"block": block, "n_partners": n_partners})
        .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .selectExpr(
            "concat_ws(':', hex(pool.id), least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(block - partner)) AS side",
            "slice(pools.id, 1, place) AS larger_pools",
            *("node", "root", "short_sketch", "outline"),
        )
    )
    tiles = tile_assignments.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return map_batches(tiles, partial(_compare_tiles, method), _PAIRS_SCHEMA)


def _assign_pools(node_buckets: DataFrame, block_nodes: int) -> DataFrame:
    """Return a ``node``, ``root``, ``pool`` row for each multi-cluster pool a node belongs to.

    Buckets with the same head are merged into one pool if it fits in a block, or if its nodes need
    no more comparisons there than in the separate buckets. Otherwise each bucket is its own pool.
    """
    entries = node_buckets.select("node", "root", inline("buckets"))
    entries = entries.withColumn("head", col("head.node"))
    members = entries.groupBy("node", "root", "head").agg(
        F.min("key").alias("key"), F.sum("size").alias("size")
    )
    should_merge = col("pool.size") <= greatest("mean_faced", lit(block_nodes))
    merged_pools = _block_multi_cluster_groups(members, ["head"], block_nodes).filter(
        should_merge
    )
    merged_pools = materialize(merged_pools.select("head", "pool"))
    bucket_pools = _block_multi_cluster_groups(
        entries, ["head", "key"], block_nodes
    ).join(merged_pools, "head", "left_anti")
    bucket_pools = materialize(bucket_pools.select("key", "pool"))

    heads = node_buckets.selectExpr(
        "node", "root", "explode(array_distinct(buckets.head.node)) AS head"
    )
    by_head = join_lookup(heads, merged_pools, ["head"], "inner")
    by_key = join_lookup(
        entries.select("node", "root", "key"), bucket_pools, ["key"], "inner"
    )
    return by_head.drop("head").unionByName(by_key.drop("key"))


def _block_multi_cluster_groups(
    entries: DataFrame, by: list[str], block_nodes: int
) -> DataFrame:
    """Return the groups that span several clusters, each with its block layout as ``pool``.

    If the largest cluster fills a block, it gets dedicated blocks that are never compared with each
    other. A huge cluster with a few outside nodes therefore needs a linear rather than quadratic
    number of tiles. ``mean_faced`` is the mean ``size`` of the entries outside that cluster.
    """
    common_aggs = F.min("id").alias("id"), F.sum("faced").alias("faced")
    main_cluster = F.max(struct("count", "root", "faced")).alias("main")
    size = col("size")
    fills_block = col("main.count") >= block_nodes
    n_main_nodes = when(fills_block, col("main.count")).otherwise(0)
    pool = struct(
        *("size", "id"),
        when(fills_block, col("main.root")).alias("main_root"),
        ceil(n_main_nodes / block_nodes).alias("main_blocks"),
        ceil((size - n_main_nodes) / block_nodes).alias("other_blocks"),
    )
    mean_comparisons = try_divide(
        col("faced") - col("main.faced"), size - col("main.count")
    )
    return (
        entries.selectExpr(*by, "root", "key AS id", "size AS faced")
        .groupBy(*by, "root")
        .agg(count("*").alias("count"), *common_aggs)
        .groupBy(*by)
        .agg(main_cluster, F.sum("count").alias("size"), *common_aggs)
        .filter("size > main.count")
        .select(*by, pool.alias("pool"), mean_comparisons.alias("mean_faced"))
    )


def _verify_pairs(
    pairs: DataFrame, features: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs that pass both the sketch and the edit similarity test."""
    pairs = materialize(pairs)
    words = features.select("node", "sketch", "words")
    pairs = salted_join(pairs, words.toDF("a", "sketch_a", "words_a"), ["a"], "b")
    pairs = salted_join(pairs, words.toDF("b", "sketch_b", "words_b"), ["b"], "a")
    return map_batches(pairs, partial(_verify_pair_batches, method), _PAIRS_SCHEMA)


def _sketch_batches(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sequences = hash_word_sequences(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(words if len(words) else text.as_py().encode())
            for words, text in zip(sequences, batch["text"])
        ]
        keys = pa.array(
            [method.sketch(words) for words in sequences], pa.list_(pa.int64())
        )
        id_columns = batch.select(["row_key", "doc_id"])
        yield id_columns.append_column("digest", pa.array(digests)).append_column(
            "keys", keys
        )


def _extract_features(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sequences = hash_word_sequences(batch["text"])
        sketches = [method.sketch(words) for words in sequences]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "sketch": [keys.astype(np.uint32).tobytes() for keys in sketches],
                "words": [words.astype(np.uint32).tobytes() for words in sequences],
                "short_sketch": [keys.astype(np.uint8).tobytes() for keys in sketches],
                "outline": [words.astype(np.uint8).tobytes() for words in sequences],
            }
        )


def _verify_pair_batches(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "words_a"):
        agreements = _to_matrix(batch["sketch_a"]) == _to_matrix(batch["sketch_b"])
        pairs = batch.filter(agreements.sum(axis=1) >= method.min_agreements)
        is_match = [
            method.aligns(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
            for a, b in zip(pairs["words_a"].to_pylist(), pairs["words_b"].to_pylist())
        ]
        yield pairs.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))


def _compare_tiles(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        nodes, roots, sides = (
            batch[name].to_numpy() for name in ("node", "root", "side")
        )
        outlines = [
            np.frombuffer(outline, np.uint8) for outline in batch["outline"].to_pylist()
        ]
        lengths = np.array([len(outline) for outline in outlines])
        sketches = _to_matrix(batch["short_sketch"], np.uint8)
        profiles = np.array([*map(word_profile, outlines)])
        shares_larger_pool = _build_overlap_test(batch["larger_pools"])
        tiles = batch["tile"].dictionary_encode().indices.to_numpy()
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        pairs = [np.empty((2, 0), np.int64)]
        for row in np.flatnonzero(
            (sides <= 0) & (np.arange(len(batch)) + 1 < tile_ends)
        ):
            later_rows = slice(row + 1, tile_ends[row])
            is_candidate = (sides[later_rows] == -sides[row]) & (
                roots[later_rows] != roots[row]
            )
            if not is_candidate.any():
                continue
            # Compare each pair only in the largest pool that contains both nodes.
            candidates = (
                row
                + 1
                + np.flatnonzero(is_candidate & ~shares_larger_pool(row, later_rows))
            )
            agreements = sketches[candidates] == sketches[row]
            candidates = candidates[agreements.sum(axis=1) >= method.min_agreements]
            min_edits = edit_distance_lower_bound(
                profiles[candidates], profiles[row], lengths[candidates] - lengths[row]
            )
            candidates = candidates[
                min_edits
                <= method.most_edits(np.maximum(lengths[candidates], lengths[row]))
            ]
            if len(candidates) and lengths[row] <= _PREFILTER_WORDS:
                candidate_outlines = (outlines[other].tobytes() for other in candidates)
                min_edits = np.fromiter(
                    lcs_lower_bounds(outlines[row].tobytes(), candidate_outlines), int
                )
                candidates = candidates[
                    min_edits
                    <= method.most_edits(np.maximum(lengths[candidates], lengths[row]))
                ]
            matches = [
                other
                for other in candidates
                if method.aligns(outlines[row], outlines[other])
            ]
            pairs.append(np.broadcast_arrays(nodes[row], nodes[matches]))
        yield pa.record_batch(list(np.concatenate(pairs, axis=1)), ["a", "b"])


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = rows["tile"].index(rows["tile"][-1]).as_py()
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = rows[last_tile_start:]
    if pending is not None:
        yield pending


def _build_overlap_test(lists: pa.ListArray) -> Callable[[int, slice], np.ndarray]:
    """Return a function that tests which lists in a slice share an item with a given row's list."""
    items = lists.flatten().dictionary_encode()
    codes = items.indices.to_numpy()
    in_row = np.zeros(len(items.dictionary), bool)
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    parent_indices = np.repeat(np.arange(len(lists)), np.diff(starts))

    def overlaps(row: int, other_rows: slice) -> np.ndarray:
        has_overlap = np.zeros(other_rows.stop - other_rows.start, bool)
        row_codes = codes[starts[row] : starts[row + 1]]
        other_items = slice(starts[other_rows.start], starts[other_rows.stop])
        in_row[row_codes] = True
        has_overlap[
            parent_indices[other_items][in_row[codes[other_items]]] - other_rows.start
        ] = True
        in_row[row_codes] = False
        return has_overlap

    return overlaps


def _to_matrix(sketches: pa.Array, dtype: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype).reshape(
        len(sketches), -1
    )
