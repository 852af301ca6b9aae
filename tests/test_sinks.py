import datetime as dt

import pytest

from sluice.session import work_folder
from sluice.sinks.files import EmptyTableError, read_dataset, write_dataset
from sluice.sinks.metrics import append_metrics, metrics_row
from sluice.sinks.tables import PathTables, replace_catalog_table

SCHEMA = "id bigint, name string, amount bigint"
# Made-up text values that a CSV writer must quote or keep untrimmed.
ODD = [(1, 'a, "quoted" name', 5), (2, "line\nbreak", None), (3, "  outer spaces  ", -1), (4, None, 0),
       (5, "ünïcødé ✓", 9223372036854775807)]


@pytest.mark.parametrize("fmt", ["parquet", "CSV", "Parquet"])
def test_round_trip_and_replace(spark, fmt):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = f"{work_folder(spark, 'test_sinks')}/out"
    write_dataset(df, path, fmt)
    write_dataset(df, path, fmt)
    back = read_dataset(spark, path, fmt, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_refuses_empty_and_unknown_format(spark):
    df = spark.createDataFrame([], SCHEMA)
    path = f"{work_folder(spark, 'test_sinks')}/out"
    with pytest.raises(EmptyTableError):
        write_dataset(df, path, "parquet")
    with pytest.raises(ValueError, match="unknown output format"):
        write_dataset(spark.createDataFrame(ODD, SCHEMA), path, "xlsx")


def test_metrics_rate():
    assert metrics_row("SUCCESS", 10, 1000, 3.0)[5] == 333.33
    assert metrics_row("CRITICAL_ERROR", 10, 1000, 0.0)[4:] == (0.0, 0.0)
    assert metrics_row("SUCCESS", 10, 7, 1.23456)[4] == 1.235


def test_metrics_append_and_failed_write_is_ignored(spark):
    path = f"{work_folder(spark, 'test_sinks')}/metrics"
    for status in ("SUCCESS", "CRITICAL_ERROR"):
        append_metrics(spark, path, metrics_row(status, 10, 5, 1.0, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    assert spark.read.parquet(path).count() == 2
    assert append_metrics(spark, "\x00not a path", metrics_row("SUCCESS", 1, 1, 1.0)) is None


def test_tables_create_append_by_name_replace(spark):
    store = PathTables(spark, f"{work_folder(spark, 'test_sinks')}/wh")
    df = spark.createDataFrame(ODD, SCHEMA)
    assert store.create("t", df.schema) is True
    assert store.create("t", spark.createDataFrame([], "x string").schema) is False
    reordered = df.select("amount", "id", "name")
    store.append("t", reordered)
    store.append("t", reordered)
    assert store.read("t").count() == 10
    assert store.read("t").columns == ["id", "name", "amount"]
    store.replace("t", df)
    store.replace("t", df)
    assert store.read("t").count() == 5


def test_replace_catalog_table_twice(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = f"{work_folder(spark, 'test_sinks')}/catalog_t"
    replace_catalog_table(df, "sink_test_table", path)
    assert replace_catalog_table(df, "sink_test_table", path).count() == 5
