import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions import typing as ty


def _eval(spark, value, fn):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,expected", [
    ("007", 7), ("+5", 5), ("-0", 0), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), (" 5", None), ("5 ", None), ("1.0", None), ("1e3", None), ("5\n", None),
])
def test_long(spark, value, expected):
    assert _eval(spark, value, lambda c: ty.convert(c, "long")) == expected
    assert _eval(spark, value, ty.fits_long) == (expected is not None)


@pytest.mark.parametrize("value,fits", [
    ("1.5", True), ("-2", True), ("1e3", True), ("1.5E-3", True), ("9223372036854775808", True),
    ("1d", False), (".5", False), ("5.", False), ("inf", False), ("NaN", False), ("1,5", False),
])
def test_double(spark, value, fits):
    assert _eval(spark, value, ty.fits_double) == fits


@pytest.mark.parametrize("value,expected", [("True", True), ("FALSE", False), ("tRuE", True), ("y", None),
                                            ("yes", None), ("1", None)])
def test_boolean(spark, value, expected):
    assert _eval(spark, value, lambda c: ty.convert(c, "boolean")) == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-01-31 12:00:01", dt.datetime(2024, 1, 31, 12, 0, 1)),
    ("2024-01-31T12:00:01.5", dt.datetime(2024, 1, 31, 12, 0, 1, 500000)),
    ("2024-01-31 12:00:01.123456", dt.datetime(2024, 1, 31, 12, 0, 1, 123456)),
    ("2024-01-31 12:00:01.1234567", None),
    ("2024-01-31 24:00:00", None),
    ("2020-01-01T01:00:00+02:00", None),
    ("1/2/2020", dt.datetime(2020, 1, 2)),
    ("13/1/2020", dt.datetime(2020, 1, 13)),
    ("2020/1/2", dt.datetime(2020, 1, 2)),
    ("20200101", None),
    ("soon", None),
])
def test_timestamp_first_fitting_layout(spark, value, expected):
    assert _eval(spark, value, ty.parse_timestamp) == expected
