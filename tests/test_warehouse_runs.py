"""Runs that add to a warehouse: merges, replays of rejects, backfills, and the command line."""

import pytest

from sluice import __main__ as cli
from sluice.plans.load import load_uploads, resolve_tables
from sluice.plans.merge import merge_uploads
from sluice.plans.replay import replay_rejects, without_length_limits
from sluice.session import work_folder
from tests.landing import landing

TARGET = [
    ("payments", "id", 1, "long", True, None),
    ("payments", "note", 2, "string", True, 3),
]


def _uploads(spark, *texts):
    return landing(spark, [(i + 1, "inbox/payments", f"p{i + 1}.csv", "payments", "id,note", list(t))
                           for i, t in enumerate(texts)], TARGET)


def test_newest_version_stays_whatever_the_order_of_merges(spark):
    z = _uploads(spark, ["7,old", "8,a", ",x"], ["007,", "9,b", "9,c"])
    root = work_folder(spark, "test_merge")
    seen = []
    for i, files in enumerate(("file_id = 2", "file_id = 1", "file_id = 1", "true")):
        got = merge_uploads(spark, z.landed_files.where(files), z.file_records, z.target_columns, f"{root}/wh",
                            f"{root}/staging{i}", {"payments": "id"})
        seen.append({(r.row_id, r.file_id, r.record_no) for r in got.collect()})
    assert seen[0] == {(7, 2, 1), (9, 2, 3)}
    assert seen[1] == seen[2] == seen[3] == {(7, 2, 1), (8, 1, 2), (9, 2, 3)}
    assert {r.row_id: r.versions for r in got.collect()} == {7: 2, 8: 1, 9: 2}
    table = spark.read.parquet(f"{root}/wh/payments")
    assert {(r.id, r.note) for r in table.collect()} == {(7, None), (8, "a"), (9, "c")}


def test_replay_loads_what_fits_once(spark):
    z = _uploads(spark, ["1,abc", "2,too long", "x,too long", "3,a,b"])
    root = work_folder(spark, "test_replay")
    tables = resolve_tables(z.landed_files, z.file_records, z.target_columns)
    load_uploads(spark, z.landed_files, z.file_records, z.target_columns, f"{root}/wh", f"{root}/load", tables=tables)
    runs = [{r.record_no: r.outcome for r in replay_rejects(
        spark, z.landed_files, z.file_records, without_length_limits(tables), f"{root}/wh", f"{root}/{i}").collect()}
        for i in range(2)]
    assert runs == [{2: "loaded", 3: "still_rejected", 4: "still_rejected"}, {3: "still_rejected", 4: "still_rejected"}]
    assert sorted(r.id for r in spark.read.parquet(f"{root}/wh/payments").collect()) == [1, 2]


def test_command_line_names_a_warehouse_and_reports_refusals(spark, data_root):
    root = work_folder(spark, "test_cli")
    tables = f"{data_root}/odd"
    for _ in range(2):
        assert cli.main(["gated_publish", tables, "--warehouse", root]) == 1
    assert spark.read.parquet(f"{root}/_run_metrics").count() == 2
    with pytest.raises(SystemExit):
        cli.main(["file_audit", tables, "--warehouse", root])
