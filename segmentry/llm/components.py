"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size. The edge count never grows, and the
number of edges held by each task is bounded. Each iteration requires several shuffles, so edges are
first contracted within each partition to shorten the paths.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from segmentry.llm.salting import salted_join, with_group_totals
from segmentry.llm.workers import Batches, map_batches
from segmentry.sources.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 100_000


def connected_components(
    pairs_df: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the smallest node in the component and has no row of its own. ``task_edges`` limits
    the number of edges contracted per task and does not affect the result.
    """
    oriented_df = pairs_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges_df, n_edges = materialize_with_count(
        oriented_df.filter("node != root"), lit(True)
    )
    if not n_edges:
        return edges_df
    n_partitions = math.ceil(n_edges / task_edges)
    edges_df = materialize(
        map_batches(
            edges_df.repartition(n_partitions), _contract_partition, edges_df.schema
        )
    )
    converged = n_partitions == 1
    while not converged:
        contracted_df = _small_star(materialize(_large_star(edges_df)))
        edges_df, n_changed = materialize_with_count(contracted_df, col("moved"))
        converged = not n_changed
    return edges_df.select("node", "root")


def _contract_partition(batches: Batches) -> Batches:
    """Run union-find on one partition, linking each node to the smallest in its local component."""
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    if nodes := list(parents):
        yield pa.record_batch([nodes, [*map(find_root, nodes)]], schema=batch.schema)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return salted_join(edges_df, min_neighbour_df, ["root"], "node", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of those neighbours."""
    return (
        with_group_totals(edges_df, ["node"], "root", F.min("root").alias("lowest"))
        .selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )
