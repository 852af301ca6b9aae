"""Loads that run again, files without a header, and views of clubs."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import snapshots as S
from sluice.operators import uploads as U
from sluice.operators.clubs import club_seasons, club_spells
from sluice.operators.records import csv_scan
from sluice.plans.resume import resume_after_stop
from sluice.session import work_folder
from tests.landing import landing
from tests.test_uploads import TARGET

COMMITS = "batch_id bigint, file_id bigint, committed_at timestamp_ntz"


def test_second_resume_loads_nothing(spark):
    z = landing(spark, [(1, "inbox/payments", "p1.csv", "payments", "id,amount,note", ["1,2,x", "2,3,y"])], TARGET)
    root = work_folder(spark, "test_resume")
    commits = spark.createDataFrame([], COMMITS)
    for run, rows in ((1, 2), (2, 0)):
        out = resume_after_stop(spark, z.landed_files, z.file_records, z.target_columns, commits,
                                f"{root}/warehouse", f"{root}/staging{run}")
        assert out.count() == rows
    assert spark.read.parquet(f"{root}/warehouse/payments").count() == 2


def test_records_without_a_header_are_accounted_for(spark):
    z = landing(spark, [(1, "inbox/payments", "p1.csv", "payments", None, ['"a,b"c,2'])], TARGET)
    files = z.landed_files.withColumn("size_bytes", F.lit(8).cast("bigint"))
    got = [(r.position, r.column_name, r.value) for r in csv_scan(files, z.file_records).collect()]
    assert sorted(got) == [(1, None, "a,bc"), (2, None, "2")]
    tables = U.collect_target_tables(U.target_schema_table(files, z.file_records, z.target_columns))
    assert [r.outcome for r in U.judged_records(files, z.file_records, tables).collect()] == ["file_refused"]


def test_ids_beyond_64_bits_fail_and_keyless_feeds_too(spark):
    z = landing(spark, [(1, "raw/players/f", "players_15.csv", None, "sofifa_id", ["99999999999999999999"])], TARGET)
    with pytest.raises(Exception, match="not a 64-bit integer"):
        S.union_by_name(z.landed_files, z.file_records).collect()
    z = landing(spark, [(1, "raw/players/f", "teams_15.csv", None, "team", ["A"])], TARGET)
    with pytest.raises(ValueError, match="no snapshot file"):
        S.skip_keyless_files(z.landed_files)


def test_club_views(spark):
    rows = [(1, 2015, "A", 10), (1, 2016, "A", 20), (1, 2018, "A", 5), (2, 2016, "A", 20), (3, 2015, "Free Agent", 1)]
    df = spark.createDataFrame(rows, "sofifa_id bigint, fifa_year bigint, club_name string, value_eur bigint").selectExpr(
        "*", "1L AS wage_eur", "50L AS overall")
    spells = {(r.sofifa_id, r.first_year, r.last_year, r.first_value_eur, r.last_value_eur) for r in club_spells(df).collect()}
    assert spells == {(1, 2015, 2016, 10, 20), (1, 2018, 2018, 5, 5), (2, 2016, 2016, 20, 20), (3, 2015, 2015, 1, 1)}
    seasons = {r.fifa_year: tuple(r)[2:] for r in club_seasons(df).collect()}
    assert seasons == {2015: (1, 10, 1, 1, 1, 0, None), 2016: (2, 40, 2, 1, 1, 0, 30), 2018: (1, 5, 1, 1, 1, 0, None)}
