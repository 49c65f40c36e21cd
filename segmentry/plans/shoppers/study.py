"""End-to-end shopper pipeline: fit on the train split and score all splits with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.aggregates import group_mean
from segmentry.operators.clustering.kmeans import fit_kmeans
from segmentry.operators.clustering.model import CLUSTER, DISTANCE, FilledSegmentation
from segmentry.operators.imputation import fit_imputer
from segmentry.operators.scaling import fit_min_max
from segmentry.operators.splitting import SPLIT, separate_splits
from segmentry.plans.outputs import write_splits
from segmentry.plans.shoppers.datasets import load_split_shoppers
from segmentry.presets import CUSTOMER, N_CLUSTERS, SHOPPER_MEASURES
from segmentry.session import run_concurrently
from segmentry.sources.store import Target


def train_and_score_segments(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Impute, scale and cluster the train split, then score all splits with the saved model.

    Writes the ``segmentation`` model, the labelled ``splits``, ``split_shapes`` and ``fit``, which
    holds the row count and mean squared distance per split and cluster.
    """
    shoppers = load_split_shoppers(spark, source).select(
        CUSTOMER, SPLIT, *SHOPPER_MEASURES
    )
    train_df = separate_splits(shoppers).train
    # Median imputation does not change the min or max, so both can be fitted concurrently.
    imputer, scaler = run_concurrently(
        spark,
        lambda: fit_imputer(train_df, median=SHOPPER_MEASURES),
        lambda: fit_min_max(train_df, SHOPPER_MEASURES),
    )
    centres = fit_kmeans(
        scaler.transform(imputer.transform(train_df)), SHOPPER_MEASURES, k
    ).centres

    output = Target(spark, target)
    output.save(
        "segmentation",
        FilledSegmentation(imputer.fills, scaler.lows, scaler.highs, centres),
    )
    scored_df = output.load("segmentation", FilledSegmentation).transform(shoppers)
    labelled_df = write_splits(output, scored_df.drop(*SHOPPER_MEASURES))
    output.write("fit", group_mean(labelled_df, [SPLIT, CLUSTER], [DISTANCE]))
    return labelled_df
