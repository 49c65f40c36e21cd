import re
from datetime import date

import numpy as np
import pytest

from segmentry.functions.columns import SchemaError
from segmentry.operators.profile import null_counts
from segmentry.operators.sizes import BROADCAST_BYTES_KEY
from segmentry.plans.parcels import acquisition, datasets, preparation
from segmentry.plans.parcels.deliveries import SoldParcelStore, merge_new_transactions
from segmentry.presets import PROPERTY_MEASURES
from segmentry.sources.buckets import KeyedTable
from segmentry.sources.catalog import load_tables
from segmentry.sources.schemas import ROLL, TRANSACTIONS
from segmentry.sources.store import Target
from tests.brute_force import assert_exact_split, min_max_scale
from tests.event_log import recorded
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
    write_rows,
    write_source,
)

JANUARY, JUNE = date(2017, 1, 5), date(2017, 6, 1)
LAST_DAY = date(2017, 12, 31)
TOO_LATE = date(2018, 1, 2)


def located(parcel, **columns):
    return {
        "id": parcel,
        "parcelid": parcel,
        "latitude": 1.0,
        "longitude": 2.0,
    } | columns


def test_sold_parcels_plan_has_three_shuffles_pushdown_and_column_pruning(spark, messy):
    plan = get_physical_plan(acquisition.load_sold_parcels(spark, messy, ["fips"]))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 3 and "Broadcast" not in plan
    assert "IsNotNull(latitude)" in plan and "bedroomcnt" not in plan


def test_stored_acquired_table_loads_without_shuffles(spark, messy, target):
    acquisition.acquire_properties(spark, messy, target)
    stored_df = acquisition.load_sold_parcels(spark, f"acquired:{target}", ["fips"])
    assert_same_rows(
        stored_df, collect_rows(acquisition.load_sold_parcels(spark, messy, ["fips"]))
    )
    assert "Exchange" not in get_physical_plan(stored_df)


def test_existing_snapshot_is_reused_without_reading_source(spark, messy, target):
    first_df = acquisition.property_snapshot(spark, messy, target)
    second_df = acquisition.property_snapshot(spark, f"{target}/no-such-source", target)
    assert second_df.schema == first_df.schema == acquisition.ACQUIRED_SCHEMA
    assert_same_rows(second_df, collect_rows(first_df))


def test_funnel_and_null_counts_match_stored_prepared_table(spark, messy, target):
    preparation.prepare_properties(spark, messy, target)
    stored_df = Target(spark, target).read("prepared")
    funnel = {
        stage: shape
        for _, stage, *shape in preparation.preparation_funnel(spark, messy).collect()
    }
    assert funnel["derived"] == [stored_df.count(), len(stored_df.columns)]
    assert_same_rows(
        preparation.prepared_null_counts(spark, messy),
        collect_rows(null_counts(stored_df)),
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"remove": ["misspelt"]}, "misspelt"),
        ({"column_proportion": 1.0}, "bands need.*fips"),
    ],
)
def test_preparation_raises_schema_error_for_missing_columns(
    spark, messy, options, message
):
    with pytest.raises(SchemaError, match=message):
        preparation.prepare_properties(spark, messy, **options)


def test_removed_logerror_column_is_returned_but_not_stored(spark, messy, target):
    result = preparation.prepare_properties(spark, messy, target, remove=["logerror"])
    assert "logerror" in result.columns
    assert "logerror" not in Target(spark, target).read("prepared").columns


def test_cleaning_writes_home_tables_and_missing_value_reports(spark, messy, target):
    homes_df = preparation.clean_single_unit_homes(
        spark, messy, target, remove=["yearbuilt"]
    )
    result = homes_df.toPandas()
    output = Target(spark, target)
    assert "yearbuilt" not in output.read("homes").columns
    assert set(result.n_kept_columns) == {len(output.read("homes").columns)}
    assert output.read("complete_homes").count() == result.is_complete.sum() > 0
    assert (
        sum(collect_values(output.read("missing_by_column_after"), "count"))
        == result.n_missing.sum()
    )
    assert sum(
        collect_values(output.read("missing_by_row_before"), "row_counts")
    ) >= len(result)


def test_exploration_and_modeling_use_same_train_split(spark, messy, target):
    exploration = datasets.property_exploration_data(spark, messy, target).toPandas()
    modeling = datasets.property_modeling_data(spark, messy).toPandas()
    train = modeling[modeling.split == "train"]
    features = list(PROPERTY_MEASURES)
    assert_exact_split(modeling.split)
    assert set(exploration.parcelid[exploration.in_train]) == set(train.parcelid)

    acquired_df = acquisition.load_acquired(spark, messy)
    expected = [
        row for row in collect_rows(acquired_df) if row[0] in set(train.parcelid)
    ]
    assert_same_rows(Target(spark, target).read("train"), expected)
    scaled = modeling[[f"{name}_scaled" for name in features]]
    np.testing.assert_allclose(
        scaled, min_max_scale(modeling[features], train[features])
    )
    fips = acquired_df.toPandas().set_index("parcelid").fips[modeling.parcelid]
    assert list(modeling.is_orange) == list(fips.between(6037, 6059, inclusive="right"))
    assert list(modeling.is_ventura) == list(
        fips.between(6059, 6111, inclusive="right")
    )


def test_modeling_data_supports_custom_features_without_scaling(spark, messy):
    modeling_df = datasets.property_modeling_data(
        spark, messy, features=["yearbuilt"], scale=False
    )
    assert modeling_df.columns == [
        "parcelid",
        "logerror",
        "yearbuilt",
        "is_orange",
        "is_ventura",
        "split",
    ]


def test_incremental_merge_inserts_updates_and_deletes_parcels(
    spark, tmp_path, target, monkeypatch
):
    source = write_source(tmp_path, properties_2017=map(located, (1, 2, 3)))
    write_rows(
        tmp_path / "first",
        TRANSACTIONS,
        [(1, 0.1, JANUARY), (1, 0.2, JUNE), (2, None, JUNE)],
    )
    second_batch = [
        (1, 0.2, TOO_LATE),
        (2, NAN, TOO_LATE),
        (3, 0.3, JUNE),
        (9, 0.9, JUNE),
    ]
    write_rows(tmp_path / "second", TRANSACTIONS, second_batch)
    store = SoldParcelStore(spark, target)

    def merge_batch(name):
        merge_new_transactions(spark, source, target, delivery=str(tmp_path / name))

    def read_logerrors():
        return dict(store.parcels.read().select("parcelid", "logerror").collect())

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    merge_batch("first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        merge_batch("second")
    assert read_logerrors() == {1: 0.2, 2: None}
    for _ in range(2):
        merge_batch("second")
        assert read_logerrors() == {1: 0.1, 3: 0.3}
    assert_same_rows(store.reports.read(), [(0, 2, 0, 0), (1, 1, 1, 1), (2, 0, 0, 0)])


@pytest.mark.usefixtures("no_broadcasts")
def test_small_batch_merge_matches_rebuild_without_shuffling_stored_data(
    spark, sample, target
):
    properties_df, sales_df = load_tables(spark, sample, [ROLL, TRANSACTIONS])
    store = SoldParcelStore(spark, target)
    batch_df = sales_df.where("transactiondate = '2017-12-20'")
    store.merge(
        sales_df.where("transactiondate IS DISTINCT FROM DATE '2017-12-20'"),
        properties_df,
    )
    with recorded(spark) as metrics:
        store.merge(batch_df)
    assert (
        0 < metrics.n_shuffled < 12 * batch_df.count() + 50 < properties_df.count() / 10
    )
    stored_df = store.parcels.read()
    assert_same_rows(
        stored_df,
        collect_rows(
            acquisition.load_acquired(spark, sample).select(stored_df.columns)
        ),
    )


@pytest.mark.parametrize("size_limit", ["1", "1000000000"])
def test_property_updates_apply_only_on_refresh_for_any_broadcast_threshold(
    spark, tmp_path, target, settings, size_limit
):
    settings({BROADCAST_BYTES_KEY: size_limit})

    def merge_batch(name, fips, parcel_ids, **options):
        properties = [located(parcel_id, fips=fips) for parcel_id in (1, 2, 3)]
        source = write_source(tmp_path / name, properties_2017=properties)
        write_rows(
            tmp_path / name / "delivery",
            TRANSACTIONS,
            [(p, 0.1, JUNE) for p in parcel_ids],
        )
        batch_path = f"{source}/delivery"
        merged_df = merge_new_transactions(
            spark, source, target, delivery=batch_path, **options
        )
        return dict(merged_df.select("parcelid", "fips").collect())

    assert merge_batch("first", 6037, [1, 2]) == {1: 6037, 2: 6037}
    assert merge_batch("edited", 6059, [2, 3]) == {1: 6037, 2: 6037, 3: 6037}
    assert merge_batch("refreshed", 6059, [3], refresh=True) == {
        1: 6059,
        2: 6059,
        3: 6059,
    }
    reports_df = SoldParcelStore(spark, target).reports.read()
    assert_same_rows(reports_df, [(0, 2, 0, 0), (1, 1, 0, 0), (2, 0, 3, 0)])


def test_preparation_reads_stored_acquired_table_without_copying(spark, messy, target):
    stored_df = acquisition.acquire_properties(spark, messy, target)
    prepared = preparation.prepare_parcels(
        acquisition.load_acquired(spark, f"acquired:{target}")
    )
    assert prepared.table.inputFiles() == stored_df.inputFiles()


def test_value_and_null_counts_handle_empty_table(spark, empty):
    expected = [
        ("missing_by_column", n, "*", 0, None)
        for n in acquisition.ACQUIRED_SCHEMA.names
    ]
    assert_same_rows(acquisition.acquired_counts_and_gaps(spark, empty), expected)
