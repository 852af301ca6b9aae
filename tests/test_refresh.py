"""The published history follows new files, late ones included, without touching other seasons."""

import pytest

from sluice.operators import snapshots as S
from sluice.plans import refresh as R
from sluice.session import work_folder
from tests.landing import landing

FOLDER = "raw/players/f"
# Made-up seasons: a late file that precedes players_16.csv by name, and one without a season.
FILES = [
    (1, FOLDER, "players_15.csv", None, "sofifa_id,club,overall", ["1,A,50", "2,,70", "1,A,60"]),
    (2, FOLDER, "players_16.csv", None, "sofifa_id,club_name,overall", ["1,A,51", "3,B,1"]),
    (3, FOLDER, "notes.csv", None, "text", ["x"]),
    (4, FOLDER, "players (16).csv", None, "sofifa_id,club_name,overall", ["3,B,9", "1,A,51", "5,C,2", ",,3"]),
    (5, FOLDER, "players.csv", None, "sofifa_id,club_name,overall", ["7,D,4", ",,1", ",,1"]),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _refresh(spark, root, n):
    zone = landing(spark, FILES[:n])
    changed = R.refresh_history(spark, zone.landed_files, zone.file_records, root)
    assert _rows(R.published_history(spark, root)) == _rows(S.consolidate_snapshots(zone.landed_files, zone.file_records))
    return sorted((r.sofifa_id or 0, r.fifa_year or 0, r.change) for r in changed.collect())


def test_refreshed_history_equals_a_consolidation_of_all_files(spark):
    root = work_folder(spark, "test_refresh")
    assert _refresh(spark, root, 1) == [(1, 2015, "inserted"), (2, 2015, "inserted")]
    assert _refresh(spark, root, 3) == [(1, 2016, "inserted"), (3, 2016, "inserted")]
    assert _refresh(spark, root, 4) == [(0, 2016, "inserted"), (3, 2016, "updated"), (5, 2016, "inserted")]
    assert _refresh(spark, root, 5) == [(0, 0, "inserted"), (7, 0, "inserted")]
    assert _refresh(spark, root, 5) == []


def test_refresh_that_died_leaves_no_trace(spark, monkeypatch):
    root = work_folder(spark, "test_refresh")
    _refresh(spark, root, 1)
    before = _rows(R.published_history(spark, root))
    zone = landing(spark, FILES[:2])
    with monkeypatch.context() as m:
        m.setattr(R, "FILES_TABLE", "no such folder/\0")
        with pytest.raises(Exception):
            R.refresh_history(spark, zone.landed_files, zone.file_records, root)
    assert _rows(R.published_history(spark, root)) == before
    assert _refresh(spark, root, 2) == [(1, 2016, "inserted"), (3, 2016, "inserted")]


def test_only_seasons_of_new_files_are_read(spark):
    root = work_folder(spark, "test_refresh")
    _refresh(spark, root, 2)
    read = R.published_rows(spark, root, [2016])
    assert {r.fifa_year for r in read.select("fifa_year").distinct().collect()} == {2016}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2016" in plan and "2015" not in plan
    assert R.published_rows(spark, root, [2017]).isEmpty()
