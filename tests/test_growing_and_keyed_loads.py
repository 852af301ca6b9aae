"""Loads that go on where they stopped, keep keys, repair tables and follow types over time."""

import datetime as dt
from sluice.plans.growing import load_new_records
from sluice.plans.keyed import Reference, load_with_keys
from sluice.plans.load import REJECTS_TABLE, resolve_tables, stage_judged
from sluice.plans.repair import marked_rows, repair_tables
from sluice.plans.types import type_changes, update_profiles
from sluice.operators.uploads import judged_records
from sluice.session import work_folder
from sluice.sinks.tables import PathTables
from tests.landing import landing

TARGET = [("payments", "id", 1, "long", True, None), ("payments", "player_id", 2, "long", True, None)]


def zone(spark, *texts):
    return landing(spark, [(i + 1, "inbox/payments", f"p{i + 1}.csv", "payments", "id,player_id", list(t))
                           for i, t in enumerate(texts)], TARGET)


def test_a_stopped_load_goes_on_within_the_file(spark):
    z = zone(spark, [f"{i},1" if i != 4 else "x,1" for i in range(1, 9)] + ["", ""], ["70,1"])
    root = work_folder(spark, "test_growing")
    tables = resolve_tables(z.landed_files, z.file_records, z.target_columns)
    asked = []

    def stop():
        asked.append(1)
        return len(asked) == 3

    def run(name, records, **options):
        got = load_new_records(spark, z.landed_files, records, tables, f"{root}/wh", f"{root}/{name}", **options)
        return {tuple(r) for r in got.files.collect()}, got.outcomes.count(), got.stopped

    early = z.file_records.where("record_no < 8")
    assert run("a", early, step_records=3, stop=stop) == ({(1, 1, 6, 5, 1), (2, 1, 1, 1, 0)}, 7, True)
    assert run("b", early) == ({(1, 7, 7, 1, 0)}, 1, False)
    assert run("c", z.file_records, step_records=2) == ({(1, 8, 10, 1, 0)}, 1, False)
    assert run("d", z.file_records) == (set(), 0, False)
    store = PathTables(spark, f"{root}/wh")
    assert sorted(r.id for r in store.read("payments").collect()) == [1, 2, 3, 5, 6, 7, 8, 70]
    assert store.read(REJECTS_TABLE).count() == 1


def test_keys_hold_within_and_across_loads(spark):
    z = zone(spark, ["1,10", "2,99", "007,", ",10", ",10", "bad,10"], ["2,10", "2,10", "7,99", "7,10", "3,"])
    root = work_folder(spark, "test_keyed")
    players = Reference("player_id", spark.createDataFrame([(10,)], "id bigint"))

    def run(name, files):
        got = load_with_keys(spark, z.landed_files.where(files), z.file_records, z.target_columns, players, f"{root}/wh",
                             f"{root}/{name}", {"payments": "id"})
        return {(r.file_id, r.record_no): r.outcome for r in got.collect()}

    assert run("all", "true") == {
        (1, 1): "accepted", (1, 2): "unknown_player", (1, 3): "accepted", (1, 4): "accepted", (1, 5): "accepted",
        (2, 1): "accepted", (2, 2): "duplicate_id", (2, 3): "unknown_player", (2, 4): "duplicate_id", (2, 5): "accepted"}
    assert set(run("again", "file_id = 2").values()) == {"duplicate_id", "unknown_player"}
    store = PathTables(spark, f"{root}/wh")
    assert sorted(r.id or 0 for r in store.read("payments").collect()) == [0, 0, 1, 2, 3, 7]
    assert {r.error for r in store.read(REJECTS_TABLE).collect()} == {"duplicate_id", "unknown_player"}


def test_repair_leaves_each_record_once(spark):
    z = zone(spark, ["1,1", "1,1", "x,1"], ["5,1"], ["x,2"])
    root = work_folder(spark, "test_repair")
    tables = resolve_tables(z.landed_files, z.file_records, z.target_columns)
    rows = marked_rows(stage_judged(judged_records(z.landed_files, z.file_records, tables), f"{root}/s"), tables["payments"])
    # Damage made up for the test: the first record of file 1 three times, its second one missing, file 2 never loaded.
    first = rows.where("_file_id = 1 AND _record_no = 1")
    store = PathTables(spark, f"{root}/wh")
    store.replace("payments", first.union(first).union(first))
    log = spark.createDataFrame([(4, 1, dt.datetime(2020, 1, 1))], "batch_id bigint, file_id bigint, committed_at timestamp_ntz")

    def run(name):
        got = repair_tables(spark, z.landed_files, z.file_records, z.target_columns, log, f"{root}/wh", f"{root}/{name}")
        return sorted((r.file_id, *r[2:]) for r in got.collect())

    assert run("a") == [(1, 3, 2, 1, 2), (2, 0, 0, 1, 1), (3, 0, 0, 0, 0)]
    assert run("b") == [(1, 2, 0, 0, 2), (2, 1, 0, 0, 1), (3, 0, 0, 0, 0)]
    assert sorted(r.id for r in store.read("payments").collect()) == [1, 1, 5]
    assert sorted((r.batch_id, r.file_id) for r in store.read("_load_commits").collect()) == [(5, 2), (5, 3)]


def test_types_follow_files_in_any_grouping(spark):
    z = landing(spark, [
        (1, "raw/f", "a.csv", None, "a,B b,c", ["1,NA,true"]), (2, "raw/f", "b.csv", None, "a,b_b,b b", ["2.5,x,y"]),
        (3, "raw/f", "c.csv", None, "c,a", ["true,1", "maybe,"]), (4, "raw/g", "d.csv", None, "a", ["2020-01-01"]),
        (5, "raw/f", "e.csv", None, "a", ["z"])])
    want = {("raw/f", "a", 1, None, "long"), ("raw/f", "c", 1, None, "boolean"), ("raw/f", "a", 2, "long", "double"),
            ("raw/f", "b_b", 2, None, "string"), ("raw/f", "c", 3, "boolean", "string"), ("raw/g", "a", 4, None, "timestamp"),
            ("raw/f", "a", 5, "double", "string")}
    for groups in (["true"], ["file_id IN (2, 5)", "file_id = 2", "true"]):
        root = work_folder(spark, "test_types")
        for files in groups:
            listed = z.landed_files.where(files)
            unread = z.file_records if files != "true" or len(groups) == 1 else z.file_records.where("file_id NOT IN (2, 5)")
            profiles = update_profiles(spark, listed, unread, root)
        assert {tuple(r) for r in type_changes(z.landed_files, profiles).collect()} == want
