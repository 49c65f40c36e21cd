"""Each job is interrupted between a batch's write and commit, so it replays it on restart."""

from datetime import date
from pathlib import Path

import pytest

from segmentry.presets import AREA
from segmentry.sources.schemas import ROLL, TRANSACTIONS
from segmentry.streaming import transactions
from tests.brute_force import read_source
from tests.event_log import recorded
from tests.support import NAN, assert_same_rows, write_source

MARCH = date(2017, 3, 9)
JUNE = date(2017, 6, 30)
NEXT_YEAR = date(2018, 1, 1)


@pytest.fixture
def source(tmp_path):
    coords = {"latitude": 1.0, "longitude": 1.0}
    attributes = {
        "fips": 6059,
        "regionidzip": 96001.7,
        AREA: 900,
        "propertylandusetypeid": 261,
    }
    return write_source(
        tmp_path / "source",
        properties_2017=[
            {
                "id": 1,
                "parcelid": 1,
                "latitude": NAN,
                "longitude": 1.0,
                "regionidzip": 5,
            },
            {"id": 2, "parcelid": 1, **coords, **attributes},
            {"id": 3, "parcelid": 1, **coords, "regionidzip": 6},
            {"id": 4, "parcelid": 2, **coords},
        ],
        propertylandusetype=[(261, "House")],
        predictions_2017=[(1, x, MARCH) for x in (1, 2, 3, 4, 100, NAN)]
        + [(1, 900, NEXT_YEAR)],
    )


def test_late_older_record_does_not_overwrite_newer_record(inbox, target):
    first_stream = inbox.deliver(
        TRANSACTIONS, [(1, 0.5, JUNE), (2, NAN, JUNE)], [(3, NAN, MARCH)]
    )
    transactions.stream_latest_transactions(first_stream, target)
    inbox.lose_last_commit()
    late = [
        (1, 0.1, MARCH),
        (1, 0.7, JUNE),
        (1, 0.0, NEXT_YEAR),
        (2, 0.9, JUNE),
        (4, 0.1, None),
    ]
    result_df = transactions.stream_latest_transactions(
        inbox.deliver(TRANSACTIONS, late), target
    )
    assert_same_rows(result_df, [(1, 0.5, JUNE), (2, 0.9, JUNE), (3, None, MARCH)])


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_transaction_is_enriched_or_quarantined_exactly_once(
    request, inbox, source, target, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    first_stream = inbox.deliver(
        TRANSACTIONS, [(1, 0.5, JUNE), (1, 0.5, JUNE), (9, 0.1, None)]
    )
    transactions.stream_enrich_transactions(first_stream, source, target)
    inbox.lose_last_commit()
    second_stream = inbox.deliver(
        TRANSACTIONS, [(1, NAN, None), (1, 0.2, NEXT_YEAR), (2, 0.3, MARCH)]
    )
    attributes = ("Orange County", 96001.7, 900.0, "House")
    null_attributes = [None] * 4
    assert_same_rows(
        transactions.stream_enrich_transactions(second_stream, source, target),
        [
            *[(1, 0.5, JUNE, "ok", *attributes)] * 2,
            (9, 0.1, None, "no_property", *null_attributes),
            (1, None, None, "no_date", *attributes),
            (1, 0.2, NEXT_YEAR, "after_cutoff", *attributes),
            (2, 0.3, MARCH, "ok", *null_attributes),
        ],
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job", [transactions.stream_enrich_transactions, transactions.stream_zip_mean_error]
)
def test_batches_do_not_reshuffle_listings_or_leak_temp_tables(
    spark, inbox, sample, target, job
):
    def measure_run(n_batches):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        n_tables_before = len(list(checkpoint_dir.glob("*/*")))
        with recorded(spark) as metrics:
            job(inbox.deliver(TRANSACTIONS, *[rows] * n_batches), sample, target)
        return (
            metrics.n_shuffled,
            len(list(checkpoint_dir.glob("*/*"))) - n_tables_before,
        )

    rows = [
        (parcel_id, 0.1, JUNE) for parcel_id in read_source(sample, ROLL).parcelid[:20]
    ]
    (base_n_shuffled, base_n_tables), (n_shuffled, n_tables) = measure_run(
        1
    ), measure_run(3)
    assert n_shuffled - base_n_shuffled < 1_000 < base_n_shuffled / 10
    assert n_tables == base_n_tables


def test_late_records_are_aggregated_by_event_month(inbox, source, target):
    first_stream = inbox.deliver(
        TRANSACTIONS, [(1, 1.0, MARCH)], [(1, 1.0, MARCH), (1, 8.0, NEXT_YEAR)]
    )
    transactions.stream_zip_mean_error(first_stream, source, target)
    inbox.lose_last_commit()
    late = [
        (1, 4.0, MARCH),
        (1, NAN, MARCH),
        (1, 9.0, None),
        (2, 9.0, MARCH),
        (9, 9.0, MARCH),
    ]
    assert_same_rows(
        transactions.stream_zip_mean_error(
            inbox.deliver(TRANSACTIONS, late), source, target
        ),
        [(96001, date(2017, 3, 1), 3, 2.0), (96001, NEXT_YEAR, 1, 8.0)],
    )


def test_outlier_threshold_is_fitted_once_and_reused(inbox, source, target):
    first_stream = inbox.deliver(
        TRANSACTIONS, [(1, 7.0, JUNE), (1, 9.0, None), (1, 9.0, None)]
    )
    transactions.stream_error_outliers(first_stream, source, target)
    inbox.lose_last_commit()
    second_stream = inbox.deliver(TRANSACTIONS, [(2, 7.5, NEXT_YEAR), (2, NAN, JUNE)])
    assert_same_rows(
        transactions.stream_error_outliers(
            second_stream, f"{target}/no-such-source", target
        ),
        [*[(1, 9.0, None, 7.0, 2.0)] * 2, (2, 7.5, NEXT_YEAR, 7.0, 0.5)],
    )


def test_no_outliers_are_flagged_without_historical_data(inbox, empty, target):
    stream = inbox.deliver(TRANSACTIONS, [(1, 99.0, JUNE)])
    assert transactions.stream_error_outliers(stream, empty, target).count() == 0


def test_empty_stream_returns_empty_results(inbox, source):
    empty_stream = inbox.deliver(TRANSACTIONS)
    assert transactions.stream_latest_transactions(empty_stream).count() == 0
    assert transactions.stream_zip_mean_error(empty_stream, source).count() == 0
    assert transactions.stream_error_outliers(empty_stream, source).count() == 0
