import csv
import io

import pytest
from pyspark.sql import functions as F

from sluice.functions.csvtext import (NULL_TOKENS, detect_delimiter, field_value, header_names, split_raw,
                                      unquote)

# Made-up records exercising quoting, empty fields and embedded line feeds.
RECORDS = [
    "a,b,c",
    "1,\"x \"\"y\"\", z\",3",
    ",,",
    "a,",
    ",a",
    "single",
    "\"multi\nline\",2",
    "\"\",empty quoted",
    "  spaced  ,\"  quoted spaces  \"",
    "ünï,çødé,日本",
    "\"a,b\",\"c\"\"d\",\"\"\"\"",
]


@pytest.mark.parametrize("delim", [",", "\t", ";", "|"])
def test_split_matches_python_csv(spark, delim):
    texts = [r.replace(",", delim) if delim != "," else r for r in RECORDS]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    raw = df.select(F.transform(split_raw(F.col("text"), F.lit(delim)), unquote).alias("f")).collect()
    for t, row in zip(texts, raw):
        expected = next(csv.reader(io.StringIO(t, newline=""), delimiter=delim))
        assert row.f == expected, t


def test_field_value_nulls_tokens_and_pads(spark):
    df = spark.createDataFrame([(",".join(NULL_TOKENS) + ",x",)], "text string")
    raw = split_raw(F.col("text"), ",")
    n = len(NULL_TOKENS) + 1
    got = df.select(*[field_value(raw, F.lit(i)).alias(f"v{i}") for i in range(1, n + 2)]).first()
    assert list(got)[: n - 1] == [None] * (n - 1)
    assert got[n - 1] == "x"
    assert got[n] is None  # beyond the record
    # Tokens are exact: outer spaces or other case make a value.
    df2 = spark.createDataFrame([(" NA,Null,NAN",)], "text string")
    r = df2.select(*[field_value(split_raw(F.col("text"), ","), F.lit(i)).alias(f"v{i}") for i in (1, 2, 3)]).first()
    assert list(r) == [" NA", "Null", "NAN"]


@pytest.mark.parametrize("header,expected", [
    ("a,b,c", ","),
    ("a\tb\tc", "\t"),
    ("a;b;c", ";"),
    ("a|b|c", "|"),
    ("single", ","),
    ("a,b;c;d", ";"),
    ("a,b;c", ","),
    ("a;b\tc", "\t"),
    ("\"x;y;z\",b", ","),
])
def test_detect_delimiter(spark, header, expected):
    df = spark.createDataFrame([(header,)], "h string")
    assert df.select(detect_delimiter(F.col("h")).alias("d")).first().d == expected


def test_header_names_drop_bom_and_keep_spaces(spark):
    df = spark.createDataFrame([("\ufeff User ID ,\"Unit, Price\",,B",)], "h string")
    assert df.select(header_names(F.col("h"), ",").alias("n")).first().n == [" User ID ", "Unit, Price", "", "B"]
