"""Loads that die between two writes and are run again."""

import pytest
from pyspark.sql import functions as F

from sluice.plans.load import REJECTS_TABLE, load_uploads, resolve_tables
from sluice.plans.replay import replay_rejects, without_length_limits
from sluice.plans.resume import resume_after_stop
from sluice.session import work_folder
from sluice.sinks.tables import PathTables, TableCommit
from tests.landing import landing
from tests.test_repeatable_loads import COMMITS

TARGET = [(t, c, i + 1, kind, True, 3 if c == "note" else None)
          for t in ("payments", "refunds") for i, (c, kind) in enumerate([("id", "long"), ("note", "string")])]


class Died(RuntimeError):
    pass


def dies(monkeypatch, owner, method, after):
    """Let ``method`` fail once it has been called ``after`` times."""
    plain, calls = getattr(owner, method), []

    def call(*args):
        calls.append(1)
        if len(calls) > after:
            raise Died
        return plain(*args)

    monkeypatch.setattr(owner, method, call)


@pytest.fixture(scope="module")
def zone(spark):
    return landing(spark, [(1, "inbox/payments", "p.csv", "payments", "id,note", ["1,a", "2,b", "x,c", "9,long"]),
                           (2, "inbox/refunds", "r.csv", "refunds", "id,note", ["3,a", "4,b"])], TARGET)


def contents(store):
    return {t: sorted(r.id for r in store.read(t).collect()) for t in ("payments", "refunds")}


# A commit first appends to both tables and the rejects, then is renamed once, then moves its files.
@pytest.mark.parametrize("owner, method, after", [
    (TableCommit, "append", 1), (TableCommit, "append", 2), (TableCommit, "append", 3),
    (PathTables, "_rename", 0), (PathTables, "_rename", 1), (PathTables, "_rename", 2)])
def test_each_record_is_there_once_after_a_second_run(spark, monkeypatch, zone, owner, method, after):
    root = work_folder(spark, "test_commits")

    def run(attempt):
        return resume_after_stop(spark, zone.landed_files, zone.file_records, zone.target_columns,
                                 spark.createDataFrame([], COMMITS), f"{root}/wh", f"{root}/{attempt}").count()

    with monkeypatch.context() as broken:
        dies(broken, owner, method, after)
        with pytest.raises(Died):
            run(0)
    run(1)
    store = PathTables(spark, f"{root}/wh")
    assert contents(store) == {"payments": [1, 2], "refunds": [3, 4]}
    assert sorted(r.record_no for r in store.read(REJECTS_TABLE).collect()) == [3, 4]
    assert run(2) == 0


@pytest.mark.parametrize("method, owner", [("append", TableCommit), ("_rename", PathTables)])
def test_a_replay_that_died_settles_its_rejects_once(spark, monkeypatch, zone, owner, method):
    root = work_folder(spark, "test_commits")
    tables = resolve_tables(zone.landed_files, zone.file_records, zone.target_columns)
    load_uploads(spark, zone.landed_files, zone.file_records, zone.target_columns, f"{root}/wh", f"{root}/load", tables=tables)

    def replay(attempt):
        return replay_rejects(spark, zone.landed_files, zone.file_records, without_length_limits(tables), f"{root}/wh",
                              f"{root}/{attempt}").where(F.col("outcome") == "loaded").count()

    with monkeypatch.context() as broken:
        dies(broken, owner, method, 1)
        with pytest.raises(Died):
            replay(0)
    replay(1)
    assert replay(2) == 0
    assert contents(PathTables(spark, f"{root}/wh"))["payments"] == [1, 2, 9]


def test_loading_the_same_files_again_adds_them_again(spark, zone):
    root = work_folder(spark, "test_commits")
    for i in range(2):
        load_uploads(spark, zone.landed_files, zone.file_records, zone.target_columns, f"{root}/wh", f"{root}/{i}")
    assert contents(PathTables(spark, f"{root}/wh")) == {"payments": [1, 1, 2, 2], "refunds": [3, 3, 4, 4]}
