"""Streaming jobs for new shoppers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from segmentry.operators.aggregates import group_mean
from segmentry.operators.clustering.model import CLUSTER, Segmentation
from segmentry.operators.clustering.points import Points
from segmentry.operators.encoding import binary_flag
from segmentry.operators.missing import validate_proportions
from segmentry.plans.shoppers.saved_segments import load_saved_segmentation
from segmentry.presets import CUSTOMER, FEMALE, GENDER
from segmentry.sources.store import Target
from segmentry.streaming.runner import AppendOnlyTable, StreamingReport, run_queries

UNASSIGNED = -1


def stream_segment_assignment(
    shoppers: DataFrame,
    target: str | None = None,
    *,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assign incoming shoppers to saved segments and track running means by segment and gender.

    Shoppers with a missing feature are assigned cluster -1. Appends to ``labels`` and writes
    ``segment_summary`` after every micro-batch.
    """
    out = Target(shoppers.sparkSession, target)
    segmentation = load_saved_segmentation(out, model)
    labelled = segmentation.transform(shoppers).fillna(UNASSIGNED, [CLUSTER])
    flagged = binary_flag(labelled, GENDER, FEMALE, "is_female")
    means = group_mean(flagged, [CLUSTER, "is_female"], segmentation.features)
    labels = AppendOnlyTable(labelled.select(CUSTOMER, CLUSTER), out.location("labels"))
    summary = StreamingReport(means, out.location("segment_summary"))
    run_queries(out, every, labels=labels.writer(), segment_summary=summary.writer())
    return summary.read()


@dataclass(frozen=True)
class MovingCentres:
    """State for streaming mini-batch k-means (Sculley, 2010) with optional exponential decay.

    ``weights`` is the effective (decayed) row count of each centre, and ``sizes`` is the total
    number of streamed rows assigned to it.
    """

    features: list[str]
    centres: list[list[float]]
    weights: list[float]
    sizes: list[int]
    last_batch: int = -1

    @classmethod
    def starting_at(cls, segmentation: Segmentation) -> "MovingCentres":
        """Initialize from a saved model's centres, weighted by its cluster sizes if available."""
        zeros = [0] * segmentation.k
        return cls(
            segmentation.features,
            segmentation.centres,
            segmentation.sizes or zeros,
            zeros,
        )

    def segmentation(self) -> Segmentation:
        """Return the current centres as a model that can label rows."""
        return Segmentation(self.features, self.centres, self.sizes)

    def absorb(
        self, batch: DataFrame, batch_id: int, retention: float
    ) -> "MovingCentres":
        """Update each centre to the weighted mean of its history and its assigned batch rows."""
        current = self.segmentation().candidate()
        [stats] = Points.of(batch, self.features).tally([current])
        weights = retention * np.array(self.weights) + stats.sizes
        learning_rates = stats.sizes / np.maximum(weights, 1)
        new_centres = current.centres + learning_rates[:, None] * (
            stats.means - current.centres
        )
        sizes = stats.sizes + self.sizes
        return MovingCentres(
            self.features,
            new_centres.tolist(),
            weights.tolist(),
            sizes.tolist(),
            batch_id,
        )


def stream_update_centres(
    shoppers: DataFrame,
    target: str | None = None,
    *,
    model: str | None = None,
    retention: float = 0.9,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update segment centres from incoming shoppers, without refitting on history.

    ``retention`` is the decay factor applied to existing weights on each micro-batch: 1 makes each
    centre the mean of all its shoppers so far, while lower values adapt to drift. Returns the
    centres with their assigned row counts. After every micro-batch, saves the state as
    ``moving_centres`` and the model as ``segmentation`` for downstream jobs.
    """
    validate_proportions(retention)
    out = Target(shoppers.sparkSession, target)
    if not out.has("moving_centres"):
        out.save(
            "moving_centres",
            MovingCentres.starting_at(load_saved_segmentation(out, model)),
        )

    def update_centres(batch: DataFrame, batch_id: int) -> None:
        state = out.load("moving_centres", MovingCentres)
        if batch_id > state.last_batch:
            state = state.absorb(batch, batch_id, retention)
            out.save("moving_centres", state)
        out.save("segmentation", state.segmentation())

    run_queries(
        out, every, moving_centres=shoppers.writeStream.foreachBatch(update_centres)
    )
    final_state = out.load("moving_centres", MovingCentres)
    centres = final_state.segmentation().report(out.spark, "centre_").drop("inertia")
    return centres.withColumn("n_batches", lit(final_state.last_batch + 1))
