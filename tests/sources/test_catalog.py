import pytest

from segmentry.functions.columns import SchemaError
from segmentry.sources.catalog import load_table, open_table
from tests.support import assert_same_rows


def test_load_table_rejects_unknown_table_name(spark, messy):
    with pytest.raises(ValueError, match="Unknown table 'shopers'"):
        load_table(spark, messy, "shopers")


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, table, tmp_path):
    df = table("customer_id bigint, gender string, age double, annual_income int", [])
    df.write.parquet(str(tmp_path / "shoppers.parquet"))
    with pytest.raises(
        SchemaError, match="age is double instead of int.*spending_score is absent"
    ):
        load_table(spark, str(tmp_path), "shoppers")


def test_load_table_selects_only_schema_columns(spark, table, tmp_path):
    df = table("extra int, storydesc string, storytypeid bigint", [(0, "Attic", 1)])
    df.write.parquet(str(tmp_path / "storytype.parquet"))
    assert open_table(spark, str(tmp_path), "storytype").columns == df.columns
    assert_same_rows(load_table(spark, str(tmp_path), "storytype"), [(1, "Attic")])


def test_load_table_reads_from_spark_catalog(spark, table):
    table("storytypeid bigint, storydesc string", [(1, "Attic")]).createGlobalTempView(
        "storytype"
    )
    assert_same_rows(
        load_table(spark, "catalog:global_temp", "storytype"), [(1, "Attic")]
    )
