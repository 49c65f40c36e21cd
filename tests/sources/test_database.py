"""Tests for JDBC sources, using an embedded Derby database that runs in the Spark JVM."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id
from segmentry.sources.catalog import load_table
from segmentry.sources.database import SETTINGS_PREFIX, Database, read_extract
from segmentry.sources.schemas import SHOPPERS
from tests.support import assert_same_rows, collect_rows, collect_values

# Dummy credential used only in tests.
PASSWORD = "not-a-real-password"


@pytest.fixture
def database(spark, settings, monkeypatch):
    monkeypatch.setenv("SEGMENTRY_SALES_USER", "reader")
    monkeypatch.setenv("SEGMENTRY_SALES_PASSWORD", PASSWORD)
    settings(
        {
            f"{SETTINGS_PREFIX}.sales.url": f"jdbc:derby:memory:d{uuid.uuid4().hex};create=true",
            f"{SETTINGS_PREFIX}.sales.connections": "4",
        }
    )
    return Database.from_settings(spark, "sales")


def write_jdbc_table(database, table_name, df):
    uppercase_df = df.toDF(*(column.upper() for column in df.columns))
    uppercase_df.write.jdbc(database.url, table_name, properties=database.properties)


def test_skewed_keys_are_read_once_into_balanced_partitions(spark, table, database):
    keys = [
        -(2**63),
        2**63 - 1,
        None,
        None,
        *range(1000),
        *range(2**40, 2**40 + 3000, 3),
    ]
    write_jdbc_table(database, "clumps", table("id bigint", keys))
    df = database.read_table(spark, "clumps", "id")
    assert_same_rows(df, [(key,) for key in keys])
    partition_sizes = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 1.5 * len(keys) / 4


@pytest.mark.parametrize("keys", [[], [None], [5] * 9])
def test_read_table_handles_empty_null_or_constant_partition_column(
    spark, table, database, keys
):
    write_jdbc_table(database, "few", table("id bigint", keys))
    assert_same_rows(database.read_table(spark, "few", "id"), [(key,) for key in keys])


def test_load_table_reads_from_database_source(spark, database, messy):
    shoppers_df = load_table(spark, messy, SHOPPERS)
    write_jdbc_table(database, SHOPPERS, shoppers_df)
    assert_same_rows(
        load_table(spark, "database:sales", SHOPPERS), collect_rows(shoppers_df)
    )


def test_rejects_password_in_session_config_that_spark_would_log(
    spark, settings, database
):
    settings({f"{SETTINGS_PREFIX}.sales.password": PASSWORD})
    with pytest.raises(ValueError, match="at submission or in the environment"):
        Database.from_settings(spark, "sales")


def test_error_reports_missing_config_key(spark):
    with pytest.raises(ValueError, match="spark.segmentry.database.nowhere.url"):
        Database.from_settings(spark, "nowhere")
    with pytest.raises(ValueError, match="spark.segmentry.extract.nothing.database"):
        read_extract(spark, "nothing")


@pytest.mark.parametrize(
    "url", ["jdbc:mysql://me:{}@host/db", "jdbc:mysql://host/db?password={}"]
)
def test_rejects_credentials_in_url_without_leaking_them(url):
    with pytest.raises(ValueError, match="not inside the URL") as exc_info:
        Database(url.format(PASSWORD))
    assert PASSWORD not in str(exc_info.value)
