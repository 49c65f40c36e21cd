"""Each job is interrupted between a batch's write and commit, so it replays it on restart."""

import numpy as np

from segmentry.sources.schemas import ROLL, SHOPPERS
from segmentry.streaming.listings import stream_missing_by_column
from segmentry.streaming.shoppers import (
    stream_segment_assignment,
    stream_update_centres,
)
from tests.brute_force import best_inertia, squared_distances
from tests.support import NAN, assert_same_rows


def test_missing_value_counts_accumulate_per_fips_code(inbox, target):
    assert stream_missing_by_column(inbox.deliver(ROLL), target).count() == 0
    first_batch = [{"fips": 6037, "unitcnt": NAN}, {"fips": NAN, "unitcnt": 1}]
    stream_missing_by_column(inbox.deliver(ROLL, first_batch), target)
    inbox.lose_last_commit()
    report_df = stream_missing_by_column(inbox.deliver(ROLL, [{"fips": None}]), target)
    assert report_df.count() == 2 * 22
    assert_same_rows(
        report_df.where("column_name = 'unitcnt'"),
        [(6037.0, "unitcnt", 1, 1, 1.0), (None, "unitcnt", 2, 1, 0.5)],
    )


def test_shoppers_are_labelled_and_aggregated_exactly_once(spark, inbox, target):
    first_batch = [(1, "Female", 24, 40, 75), (2, "female", None, 90, 50)]
    stream_segment_assignment(inbox.deliver(SHOPPERS, first_batch), target)
    inbox.lose_last_commit()
    second_batch = [(3, "Female", 26, 44, 75), (4, None, 60, 40, 25)]
    assert_same_rows(
        stream_segment_assignment(inbox.deliver(SHOPPERS, second_batch), target),
        [
            (0, True, 2, 25.0, 42.0, 75.0),
            (-1, False, 1, None, 90.0, 50.0),
            (2, False, 1, 60.0, 40.0, 25.0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/labels"), [(1, 0), (2, -1), (3, 0), (4, 2)]
    )


def test_centroid_is_exponentially_weighted_mean_of_assigned_shoppers(inbox, target):
    first_batch = [(1, None, 20, 40, 75), (2, None, 24, 40, 75), (3, None, None, 1, 1)]
    stream_update_centres(inbox.deliver(SHOPPERS, first_batch), target, retention=0.5)
    inbox.lose_last_commit()
    second_stream = inbox.deliver(SHOPPERS, [(4, None, 30, 40, 75)])
    assert_same_rows(
        stream_update_centres(second_stream, target, retention=0.5),
        [
            (0, 26.0, 40.0, 75.0, 3, 2),
            (1, 45.0, 90.0, 50.0, 0, 2),
            (2, 60.0, 40.0, 25.0, 0, 2),
        ],
    )


def test_streaming_kmeans_holdout_inertia_is_close_to_batch_fit(inbox, target):
    rng = np.random.default_rng(0)
    means = np.array([[32, 30, 85], [38, 115, 40], [68, 55, 15]])
    points = np.rint(
        means[rng.integers(3, size=2500)] + rng.normal(0, 9, (2500, 3))
    ).astype(int)
    *train_batches, holdout = np.split(points, 5)
    stream = inbox.deliver(
        SHOPPERS, *([(0, None, *point) for point in batch] for batch in train_batches)
    )
    centroids = (
        stream_update_centres(stream, target)
        .toPandas()
        .filter(like="centre_")
        .to_numpy()
    )
    assert squared_distances(holdout, centroids).min(1).sum() <= 1.03 * best_inertia(
        holdout, 3
    )
