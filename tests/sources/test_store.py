from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, rand

from segmentry.operators.encoding import OneHotEncoding
from segmentry.operators.imputation import fit_imputer
from segmentry.operators.missing import fit_sparsity_filter
from segmentry.operators.outliers import TukeyFences, fit_fences
from segmentry.operators.scaling import fit_min_max, fit_standard
from segmentry.presets import BASELINE_SEGMENTATION
from segmentry.sources.batches import BatchTable
from segmentry.sources.scratch import materialize, get_checkpoint_dir
from segmentry.sources.snapshot import cached_table
from segmentry.sources.store import Target
from tests.support import assert_same_rows, collect_rows, collect_values


def with_failing_task(df):
    """Return the DataFrame with a filter that makes its task fail during the write."""
    return df.repartition(1).filter(raise_error(rand().cast("string")).isNull())


def test_rerun_overwrites_table_and_failed_write_keeps_previous_version(spark, target):
    output = Target(spark, target)
    with pytest.raises(FileNotFoundError):
        output.read("t")
    first_df = output.write("t", spark.range(5))
    output.write("t", spark.range(2))
    with pytest.raises(PySparkException):
        output.write("t", with_failing_task(spark.range(9)))
    assert (output.read("t").count(), first_df.count()) == (2, 5)


def test_save_and_load_preserves_model_transform(spark, table, target):
    df = table(
        "x double, d date",
        [(0.1, date(2017, 1, 1)), (0.7, date(2017, 1, 2)), (None, None)],
    )
    output = Target(spark, target)
    models = [
        *(fit(df, ["x"]) for fit in (fit_fences, fit_min_max, fit_standard)),
        fit_imputer(df, mean=["x"], mode=["d"]),
        OneHotEncoding("d", [date(2017, 1, 1), date(2017, 1, 2)]),
        fit_sparsity_filter(df),
    ]
    for model in models:
        output.save("model", model)
        assert collect_rows(
            output.load("model", type(model)).transform(df)
        ) == collect_rows(model.transform(df))


def test_load_rejects_wrong_model_type(spark, target):
    Target(spark, target).save("model", BASELINE_SEGMENTATION)
    with pytest.raises(TypeError, match="holds a Segmentation"):
        Target(spark, target).load("model", TukeyFences)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_snapshot_is_fetched_when_missing_incomplete_or_refreshed(
    spark, target, file_format
):
    fetched_dfs = []

    def fetch():
        fetched_dfs.append(spark.range(len(fetched_dfs), len(fetched_dfs) + 1))
        return fetched_dfs[-1]

    def read_ids(**options):
        schema = spark.range(0).schema
        return collect_values(
            cached_table(
                spark, target, fetch, schema, file_format=file_format, **options
            ),
            "id",
        )

    assert read_ids() == read_ids() == [0]
    (Path(target) / "v000001" / "_SUCCESS").unlink()
    assert read_ids() == read_ids() == [1]
    assert read_ids(refresh=True) == read_ids() == [2]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_checkpoint_dir(make_fake_session("local[8]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_fake_session(master))


def test_replayed_batch_overwrites_and_failed_batch_is_not_visible(spark, target):
    batch_table = BatchTable(spark, target, spark.range(0).schema)
    assert (batch_table.last_number(), batch_table.read().count()) == (-1, 0)
    for batch_id in (0, 1, 1):
        batch_table.put(batch_id, spark.range(batch_id, batch_id + 1))
    with pytest.raises(PySparkException):
        batch_table.put(2, with_failing_task(spark.range(9)))
    assert_same_rows(batch_table.read(), [(0,), (1,)])
    assert (batch_table.last_number(), batch_table.last_number(before=1)) == (1, 0)
