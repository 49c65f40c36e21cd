"""Apply, evaluate and refit a saved segmentation model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.operators.clustering.kmeans import refine_kmeans
from segmentry.operators.clustering.model import CLUSTER, Segmentation
from segmentry.operators.clustering.reports import add_silhouette_scores
from segmentry.presets import CUSTOMER, BASELINE_SEGMENTATION
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target, load_model


@dataclass(frozen=True)
class RefinementProgress:
    """Checkpoint of a k-means refinement run initialized from the centres in ``start``."""

    start: list[list[float]]
    centres: list[list[float]]
    n_iterations: int
    finished: bool


def load_saved_segmentation(output: Target, model: str | None) -> Segmentation:
    """Load the segmentation from the path ``model``.

    If no path is given, load the target's ``saved_segmentation``, initializing it with the
    baseline segmentation if it does not exist.
    """
    if model:
        return load_model(output.spark, Segmentation, model)
    if not output.has("saved_segmentation"):
        output.save("saved_segmentation", BASELINE_SEGMENTATION)
    return output.load("saved_segmentation", Segmentation)


def assign_to_saved_centres(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: str | None = None
) -> DataFrame:
    """Assign each shopper to the nearest centre of a saved segmentation, without refitting.

    ``model`` is the path to the saved segmentation. Writes ``labelled_shoppers``.
    """
    output = Target(spark, target)
    segmentation = load_saved_segmentation(output, model)
    shoppers_df = load_table(spark, source, SHOPPERS)
    clustered_df = segmentation.transform(shoppers_df, distance="squared_distance")
    return output.write(
        "labelled_shoppers", clustered_df.select(CUSTOMER, CLUSTER, "squared_distance")
    )


def segment_silhouettes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: str | None = None
) -> DataFrame:
    """Compute per-shopper, per-cluster and overall silhouette scores for a saved segmentation.

    ``model`` is the path to the saved segmentation. Writes ``silhouettes``.
    """
    output = Target(spark, target)
    scored_df = add_silhouette_scores(
        load_table(spark, source, SHOPPERS), load_saved_segmentation(output, model)
    )
    score_columns = "silhouette", "cluster_silhouette", "overall_silhouette"
    return output.write(
        "silhouettes", scored_df.select(CUSTOMER, CLUSTER, *score_columns)
    )


def refine_saved_centres(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: str | None = None
) -> DataFrame:
    """Refit a saved segmentation, warm-starting from its centres to keep cluster IDs stable.

    Writes the ``refined_segmentation`` model, and a ``progress`` checkpoint after each iteration.
    An interrupted run resumes from that checkpoint.
    """
    output = Target(spark, target)
    saved_model = load_saved_segmentation(output, model)
    initial_model = Segmentation(saved_model.features, saved_model.centres)
    if output.has("progress"):
        checkpoint = output.load("progress", RefinementProgress)
        if checkpoint.start == saved_model.centres and not checkpoint.finished:
            initial_model = replace(
                initial_model,
                centres=checkpoint.centres,
                n_iterations=checkpoint.n_iterations,
            )

    def save_checkpoint(current_model: Segmentation, finished: bool = False) -> None:
        state = RefinementProgress(
            saved_model.centres,
            current_model.centres,
            current_model.n_iterations,
            finished,
        )
        output.save("progress", state)

    refined_model = refine_kmeans(
        load_table(spark, source, SHOPPERS), initial_model, on_progress=save_checkpoint
    )
    output.save("refined_segmentation", refined_model)
    save_checkpoint(refined_model, finished=True)
    return refined_model.report(spark, "centre_").withColumn(
        "n_rounds", lit(refined_model.n_iterations)
    )
