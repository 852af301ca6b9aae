"""Dates as people write them, and dialects where the header misleads."""

import datetime as dt

from sluice.operators.dialects import dialect_from_records
from sluice.operators.schema import convert_written_dates
from tests.landing import landing


def test_written_dates(spark):
    # Columns: mixed forms with month first, day first, not a date in every row, numbers, and offsets.
    rows = [
        '"March 5, 2020",31/12/2019,2020-01-01,5,2020-01-01T10:00:00+02:00',
        "1/2/2020,1.2.2020 09:30,NA,6,2020-01-01 10:00:00.5Z",
        "5 sep 2019 , 01-02-2020,soon,7,29-FEB-2020 23:59-01:30",
        "2020/1/31,1 May 2021 07:08:09.123456,2020-01-02,8,NA",
    ]
    z = landing(spark, [(1, "raw/f", "a.csv", None, "Us Date,eu,text,n,zoned", rows),
                        (2, "raw/f", "b.csv", None, "d,e", ["30/2/2020,13/13/2020", "1/1/2020,1/1/20"])])
    got = {}
    for r in convert_written_dates(z.landed_files, z.file_records).collect():
        got.setdefault((r.file_id, r.position, r.column_name), {})[r.record_no] = r.value
    d = dt.datetime
    assert got == {
        (1, 1, "us_date"): {1: d(2020, 3, 5), 2: d(2020, 1, 2), 3: d(2019, 9, 5), 4: d(2020, 1, 31)},
        (1, 2, "eu"): {1: d(2019, 12, 31), 2: d(2020, 2, 1, 9, 30), 3: d(2020, 2, 1), 4: d(2021, 5, 1, 7, 8, 9, 123456)},
        (1, 5, "zoned"): {1: d(2020, 1, 1, 8), 2: d(2020, 1, 1, 10, 0, 0, 500000), 3: d(2020, 3, 1, 1, 29)},
    }


def test_records_are_split_once_more_after_date_columns_are_known(spark):
    z = landing(spark, [(1, "raw/f", "a.csv", None, "day,n", ["2020-01-01,5", "2 May 2020,6"])])
    plan = convert_written_dates(z.landed_files, z.file_records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 1


def test_dialect_comes_from_the_records(spark):
    z = landing(spark, [
        (1, "raw/f", "title.csv", None, "Report, spring, draft", ["a;b", "c;d", "", "e;f;g"]),
        (2, "raw/f", "quotes.csv", None, "a,b", ["'x,y',1", "'z,,',2", "'q',3"]),
        (3, "raw/f", "tie.csv", None, "a|b", ["1|2,3", "4|5,6"]),
        (4, "raw/f", "single.csv", None, "a\tb", ["x", "y"]),
        (5, "raw/f", "none.csv", None, "a;b", []),
        (6, "raw/f", "more.csv", None, "id", ["1,2;3;4", "1,2;3;4"]),
        (7, "raw/f", "empty.csv", None, None, []),
    ])
    got = {r.file_id: (r.delimiter, r.quote) for r in dialect_from_records(z.landed_files, z.file_records).collect()}
    assert got == {1: (";", '"'), 2: (",", "'"), 3: ("|", '"'), 4: ("\t", '"'), 5: (";", '"'), 6: (";", '"')}
