from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from segmentry.plans.parcels.sales_history import SalesHistory
from segmentry.sources.schemas import SCHEMAS, TRANSACTIONS
from tests.event_log import recorded
from tests.support import NAN, assert_same_rows

JANUARY = date(2017, 1, 5)
JUNE = date(2017, 6, 1)
TOO_LATE = date(2018, 1, 2)


def test_skewed_parcel_is_spread_across_files_and_retains_history(spark, table, target):
    history = SalesHistory(spark, target)

    def add_batch_and_get_latest(batch_id, rows):
        batch_df = table(SCHEMAS[TRANSACTIONS], rows)
        history.add(batch_id, batch_df)
        return history.last_sales(batch_df)

    add_batch_and_get_latest(0, [(1, NAN, JUNE), (1, 0.0, TOO_LATE), (2, 0.5, JUNE)])
    skewed_rows = [(1, float(logerror), JANUARY) for logerror in range(8_000)]
    assert_same_rows(add_batch_and_get_latest(1, skewed_rows), [(1, None, JUNE)])
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(target).rglob("*.parquet"))
        < 1_200
    )

    with recorded(spark) as metrics:
        assert_same_rows(
            add_batch_and_get_latest(2, [(1, None, TOO_LATE)]), [(1, 1.0, JANUARY)]
        )
    assert metrics.n_shuffled < 50
    assert_same_rows(history.last_sales(), [(1, 1.0, JANUARY), (2, 0.5, JUNE)])
