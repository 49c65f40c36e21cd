"""Model evaluation reports: choosing k, profiling clusters and comparing cluster assignments."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from segmentry.functions.columns import (
    col,
    double,
    as_double,
    quote_identifier,
    quote_identifiers,
)
from segmentry.functions.scalars import constant_array, level_index, uniform
from segmentry.operators.aggregates import count_with_zero_fill, group_mean
from segmentry.operators.clustering.assignment import ASSIGNMENT_COLUMNS, assign
from segmentry.operators.clustering.model import CLUSTER, Segmentation
from segmentry.operators.filters import filter_not_null
from segmentry.operators.scaling import MinMaxScaler
from segmentry.sources.literal import literal_table


def elbow_curve(spark: SparkSession, models: Mapping[int, Segmentation]) -> DataFrame:
    """Return the inertia and centres for each k, excluding models fitted on no rows."""
    rows = [(k, m.n_rows, m.inertia, m.centres) for k, m in models.items() if m.centres]
    schema = "k int, n_rows bigint, inertia double, centres array<array<double>>"
    return literal_table(spark, rows, schema)


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k at which the log-inertia curve is farthest below its chord.

    Up to that k, adding a cluster gives an above-average relative reduction in inertia. On a linear
    scale, the large initial drop would bias the elbow toward too few clusters.
    """
    k_values = sorted(inertias)
    if zero_inertia_ks := [k for k in k_values if inertias[k] == 0]:
        return zero_inertia_ks[0]
    log_inertias = np.log([inertias[k] for k in k_values])
    chord = np.interp(
        k_values, [k_values[0], k_values[-1]], [log_inertias[0], log_inertias[-1]]
    )
    return k_values[int(np.argmax(chord - log_inertias))]


def predict_for_each_k(
    df: DataFrame, keys: Sequence[str], models: Mapping[int, Segmentation]
) -> DataFrame:
    """Predict ``cluster`` with every model in a single scan, returning a row per key and ``k``."""
    assigned_df = assign(
        df, _shared_features(models), [m.candidate() for m in models.values()]
    )
    k = constant_array(list(models), "int")[F.col("_candidate")]
    return assigned_df.select(
        *quote_identifiers(keys), k.alias("k"), col("_cluster").alias(CLUSTER)
    )


def sweep_grid(
    df: DataFrame,
    models: Mapping[int, Segmentation],
    scaler: MinMaxScaler,
    bin_count: int = 50,
) -> DataFrame:
    """Return ``n_rows`` for each ``k``, cluster and non-empty cell of a 2D histogram.

    ``df`` must have no missing features. ``scaler`` holds the min and max of the x and y columns;
    if an axis has zero range, its values go in the middle bin.
    """

    def bin_index(name: str) -> Column:
        low = double(scaler.lows[name])
        high = double(scaler.highs[name])
        position = try_divide((as_double(df, name) - low) * bin_count, high - low)
        position = coalesce(position, lit(bin_count // 2))
        return least(position, lit(bin_count - 1)).cast("int")

    def lookup_by_model(values: list, data_type: str) -> Column:
        return constant_array(values, data_type)[F.col("_candidate")]

    bin_cols = (
        bin_index(name).alias(f"{axis}_bin")
        for axis, name in zip("xy", scaler.lows, strict=True)
    )
    assigned_df = assign(
        df, _shared_features(models), [m.candidate() for m in models.values()]
    )
    grouped = assigned_df.groupBy(
        "_candidate", col("_cluster").alias(CLUSTER), *bin_cols
    )
    centres = lookup_by_model(
        [model.centres for model in models.values()], "array<array<double>>"
    )
    return grouped.agg(count("*").alias("n_rows")).select(
        lookup_by_model(list(models), "int").alias("k"),
        *(CLUSTER, "x_bin", "y_bin", "n_rows"),
        lookup_by_model([model.n_rows for model in models.values()], "bigint").alias(
            "n_total"
        ),
        get(centres, CLUSTER).alias("centre"),
    )


def add_silhouette_scores(df: DataFrame, model: Segmentation) -> DataFrame:
    """Add ``cluster``, each row's ``silhouette``, and the per-cluster and overall mean scores.

    With squared Euclidean distance, the mean distance to a cluster's rows equals the distance to
    their mean plus their variance, so no pairwise distances are needed. Singleton clusters score 0.
    Scores are null for rows with a missing feature, and for all rows if fewer than two clusters
    are non-empty.
    """
    labelled_df = model.transform(df)
    cluster = F.col(CLUSTER)
    feature_cols = [as_double(df, name) for name in model.features]
    cluster_stats = (
        labelled_df.filter(cluster.isNotNull())
        .groupBy(CLUSTER)
        .agg(
            count("*"), array(*map(avg, feature_cols)), sum(map(var_pop, feature_cols))
        )
        .collect()
    )
    score = double(None)
    if len(cluster_stats) > 1:
        distances = {
            cluster_id: sum((x - centre) ** 2 for x, centre in zip(feature_cols, mean))
            + variance
            for cluster_id, _, mean, variance in cluster_stats
        }
        size = coalesce(
            *(
                when(cluster == cluster_id, size)
                for cluster_id, size, *_ in cluster_stats
            )
        )
        own_cluster_dist = coalesce(
            *(when(cluster == cluster_id, d) for cluster_id, d in distances.items())
        )
        intra_dist = try_divide(own_cluster_dist * size, size - 1)
        inter_dist = least(
            *(when(cluster != cluster_id, d) for cluster_id, d in distances.items())
        )
        coefficient = try_divide(
            inter_dist - intra_dist, greatest(intra_dist, inter_dist)
        )
        score = when(size == 1, 0.0).otherwise(coefficient)

    scored_df = labelled_df.withColumn("silhouette", score)
    mean_scores = dict(
        scored_df.filter(cluster.isNotNull())
        .rollup(CLUSTER)
        .avg("silhouette")
        .collect()
    )
    scores_by_cluster = constant_array(
        [mean_scores.get(cluster_id) for cluster_id in range(model.k)], "double"
    )
    return scored_df.withColumns(
        {
            "cluster_silhouette": get(scores_by_cluster, cluster),
            "overall_silhouette": when(
                cluster.isNotNull(), double(mean_scores.get(None))
            ),
        }
    )


def predict_by_group(
    df: DataFrame, group_col: str, models: Mapping[Any, Segmentation]
) -> DataFrame:
    """Add ``cluster`` using the model for each row's group, or null if the group has no model."""
    if not models:
        return df.withColumn(CLUSTER, lit(None).cast("int"))
    candidates = [
        model.candidate(group_id) for group_id, model in enumerate(models.values())
    ]
    group_index = level_index(df, group_col, list(models))
    assigned_df = assign(df, _shared_features(models), candidates, group_index)
    return assigned_df.withColumn(CLUSTER, col("_cluster")).drop(*ASSIGNMENT_COLUMNS)


def _shared_features(models: Mapping[Any, Segmentation]) -> tuple[str, ...]:
    feature_lists = {tuple(model.features) for model in models.values()}
    if len(feature_lists) != 1:
        raise ValueError(
            f"The models must share one list of features, got {feature_lists}"
        )
    return feature_lists.pop()


def cluster_profile(
    labelled_df: DataFrame, names: Sequence[str], label_col: str = CLUSTER
) -> DataFrame:
    """Return ``n_rows`` and ``mean_<column>`` per cluster. The feature means are its centre."""
    return group_mean(labelled_df, [label_col], names)


def fit_coverage(
    spark: SparkSession, n_rows: int, models: Mapping[str, Segmentation]
) -> DataFrame:
    """Report how many rows each model was fitted on and how many had a missing feature."""
    rows = [(name, n_rows, m.n_rows, n_rows - m.n_rows) for name, m in models.items()]
    schema = "model string, n_rows bigint, n_fitted bigint, n_lacking_feature bigint"
    return literal_table(spark, rows, schema)


def cluster_crosstab(
    df: DataFrame, model: Segmentation, category_col: str
) -> DataFrame:
    """Cross-tabulate a categorical column against the clusters, including zero-count pairs.

    ``n_category`` is the category's total row count and ``share`` is ``n_rows / n_category``. Rows
    with a missing category or feature are excluded.
    """
    labelled_df = model.transform(filter_not_null(df, [category_col, *model.features]))
    counts_sql = ", ".join(f"count_if({CLUSTER} = {i})" for i in range(model.k))
    counts_df = labelled_df.groupBy(quote_identifier(category_col)).agg(
        expr(f"CAST(array({counts_sql}) AS array<bigint>) AS counts"),
        expr("count(*) AS n_category"),
    )
    return counts_df.selectExpr(
        "*", f"posexplode(counts) AS ({CLUSTER}, n_rows)"
    ).selectExpr(
        CLUSTER,
        quote_identifier(category_col),
        "n_rows",
        "n_category",
        "n_rows / n_category AS share",
    )


def compare_labels(labelled_df: DataFrame, k_by_column: Mapping[str, int]) -> DataFrame:
    """Return ``n_rows`` for every combination of labels in the columns of ``k_by_column``."""
    label_cols = list(k_by_column)
    labels_df = filter_not_null(labelled_df, label_cols).select(
        *quote_identifiers(label_cols)
    )
    combinations = product(*(range(k) for k in k_by_column.values()))
    expected_df = literal_table(
        labelled_df.sparkSession, combinations, labels_df.schema
    )
    return count_with_zero_fill(labels_df, expected_df)


def cluster_overlay(
    df: DataFrame,
    model: Segmentation,
    key: str,
    sample_size: int = 100,
    seed: int = 123,
) -> DataFrame:
    """Return each cluster's centre and a random sample of its rows for a scatter plot.

    The centre has ``slot`` 0 and a null key. ``n_rows`` is the cluster's size before sampling.
    """
    labelled_df = model.transform(filter_not_null(df, model.features)).select(
        CLUSTER,
        quote_identifier(key),
        *(as_double(df, name).alias(name) for name in model.features),
    )
    counts = dict(labelled_df.groupBy(CLUSTER).count().collect())
    sizes = [counts.get(i, 0) for i in range(model.k)]
    n_rows = constant_array(sizes, "bigint")[F.col(CLUSTER)]

    # Sample the rows with the lowest random values. They pass the pre-filter with overwhelming
    # probability, so the window only has to rank a few hundred rows per cluster.
    random_value = uniform(xxhash64(lit(seed), lit("overlay"), col(key)))
    rank = row_number().over(
        Window.partitionBy(CLUSTER).orderBy(random_value, col(key))
    )
    sample_df = (
        labelled_df.filter(random_value * n_rows < 4 * sample_size + 100)
        .withColumn("slot", rank)
        .filter(F.col("slot") <= sample_size)
    )
    centres_df = model.report(df.sparkSession).withColumn("slot", lit(0))
    return sample_df.unionByName(centres_df, allowMissingColumns=True).select(
        CLUSTER,
        "slot",
        *quote_identifiers([key, *model.features]),
        n_rows.alias("n_rows"),
    )
