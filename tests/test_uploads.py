from pyspark.sql import functions as F

from sluice.operators import records as R
from sluice.operators import schema as Sc
from sluice.operators import uploads as U
from sluice.plans.load import stage_judged
from tests.landing import landing

TARGET = [
    ("payments", "id", 1, "long", False, None),
    ("payments", "amount", 2, "double", True, None),
    ("payments", "note", 3, "string", True, 5),
]
# Made-up upload records: text in a number column, a missing id, an
# over-long note, a short record and one with a surplus field.
ROWS = ["1,9.5,ok", "2,oops,ok", ",1.0,ok", "4,,ok", "5,1.0,toolong", "6,1.0", "7,1.0,ok,extra", "", "8,1e3,NA"]


def _zone(spark, header="id,amount,note", extra_files=()):
    return landing(spark, [(1, "inbox/payments", "p.csv", "payments", header, ROWS), *extra_files], TARGET)


def _judge(z):
    tables = U.collect_target_tables(U.target_schema_table(z.landed_files, z.file_records, z.target_columns))
    return tables, U.judged_records(z.landed_files, z.file_records, tables)


def test_outcomes_and_reasons(spark):
    tables, judged = _judge(_zone(spark))
    got = {r.record_no: (r.outcome, r.reasons) for r in judged.collect()}
    assert got == {
        1: ("kept", []), 2: ("rejected", ["type:amount"]), 3: ("rejected", ["null:id"]), 4: ("kept", []),
        5: ("rejected", ["length:note"]), 6: ("kept", []), 7: ("rejected", ["too_many_fields"]), 9: ("kept", []),
    }
    typed = sorted(tuple(r) for r in U.typed_rows(judged, tables["payments"]).collect())
    assert typed == [(1, 9.5, "ok"), (4, None, "ok"), (6, 1.0, None), (8, 1000.0, None)]


def test_header_matched_by_normalized_name_not_position(spark):
    tables, judged = _judge(_zone(spark, header=" Note , ID,AMOUNT"))
    # The columns now read note, id, amount: record 1 gives id=9.5 and amount=ok, neither fits.
    first = judged.where(F.col("record_no") == 1).first()
    assert first.outcome == "rejected" and first.reasons == ["type:id", "type:amount"]


def test_file_lacking_a_column_is_refused_whole(spark):
    z = _zone(spark, header="id,amount")
    _, judged = _judge(z)
    assert {r.outcome for r in judged.collect()} == {"file_refused"}
    check = Sc.schema_check(z.landed_files, z.target_columns).first()
    assert (check.missing, check.extra, check.passed) == (["note"], [], False)


def test_extra_column_is_reported_and_ignored(spark):
    z = _zone(spark, header="id,amount,note,x")
    check = Sc.schema_check(z.landed_files, z.target_columns).first()
    assert (check.missing, check.extra, check.passed) == ([], ["x"], True)
    _, judged = _judge(z)
    assert judged.where("outcome = 'kept'").count() == 5  # record 7 now fits the header


def test_kept_plus_rejected_equals_input(spark):
    _, judged = _judge(_zone(spark))
    counts = {r.outcome: r["count"] for r in judged.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == len([r for r in ROWS if r])


def test_unlisted_table_is_inferred_over_all_its_files(spark):
    z = landing(spark, [
        (1, "inbox/s", "a.csv", "stadiums", "ID,Opened,Roof", ["1,2020-01-01,True", "2,2021-05-06,false"]),
        (2, "inbox/s", "b.csv", "stadiums", "roof;id;opened", ["TRUE;3;2019-02-03"]),
    ])
    tables, judged = _judge(z)
    t = tables["stadiums"]
    assert [(c.name, c.data_type, c.nullable) for c in t.columns] == [
        ("id", "long", True), ("opened", "timestamp", True), ("roof", "boolean", True)]
    rows = sorted(tuple(r) for r in U.typed_rows(judged, t).collect())
    assert [r[0] for r in rows] == [1, 2, 3] and rows[2][2] is True


def test_reject_rows_carry_raw_values(spark):
    import json

    _, judged = _judge(_zone(spark))
    rej = {r.record_no: r for r in U.reject_rows(judged).collect()}
    assert json.loads(rej[7].data) == {"id": "7", "amount": "1.0", "note": "ok", "_extra_1": "extra"}
    assert rej[2].source_file == "inbox/payments/p.csv" and "amount" in rej[2].error


def test_infer_schema_first_records_only(spark):
    texts = [str(i) for i in range(500)] + ["oops"]
    z = landing(spark, [(1, "inbox/t", "t.csv", "t", "n", texts)])
    full = Sc.infer_schema(z.landed_files, z.file_records).first().data_type
    sampled = Sc.infer_schema(z.landed_files, z.file_records, sample_rows=500).first().data_type
    assert (full, sampled) == ("string", "long")


def test_single_file_load_fails_before_writing(spark):
    import pytest

    from sluice.plans.single import LoadRefused, load_csv_file
    from sluice.session import work_folder

    z = landing(spark, [
        (1, "inbox/payments", "p.csv", "payments", "id,amount,note", ROWS),
        (2, "inbox/payments", "short.csv", "payments", "id,amount", ["1,2"]),
        (3, "inbox/payments", "empty.csv", "payments", None, []),
        (4, "inbox/newtable", "n.csv", "newtable", "a,b", ["1,x", "2,y"]),
    ], TARGET)
    out = work_folder(spark, "test_single")
    for fid, msg in ((2, "lacks required"), (3, "empty"), (9, "not listed")):
        with pytest.raises(LoadRefused, match=msg):
            load_csv_file(spark, z.landed_files, z.file_records, z.target_columns, fid,
                          f"{out}/wh", f"{out}/stage{fid}")
    got = {r.record_no: r.outcome for r in load_csv_file(
        spark, z.landed_files, z.file_records, z.target_columns, 1, f"{out}/wh", f"{out}/stage1").collect()}
    assert got == {1: "kept", 2: "rejected", 3: "rejected", 4: "kept", 5: "rejected", 6: "kept", 7: "rejected",
                   9: "kept"}
    created = load_csv_file(spark, z.landed_files, z.file_records, z.target_columns, 4, f"{out}/wh", f"{out}/stage4")
    assert {r.outcome for r in created.collect()} == {"kept"}
    assert spark.read.parquet(f"{out}/wh/newtable").dtypes == [("a", "bigint"), ("b", "string")]


def test_records_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "RECORDS_PER_TASK", 100)
    z = landing(spark, [(1, "inbox/notes", "n.csv", "notes", "id,note", [f"{i},x" for i in range(1000)])])
    dealt = R.spread(z.file_records.coalesce(1))
    assert dealt.rdd.getNumPartitions() == 10 and dealt.distinct().count() == 1000


def test_staged_records_lie_in_one_folder(spark, tmp_path):
    tables, judged = _judge(_zone(spark))
    staged = stage_judged(judged, f"{tmp_path}/staged")
    assert staged.where("outcome = 'kept' AND target_table = 'payments'").count() == 4
    # Folders by table would need every task to sort its rows.
    assert not [d for d in (tmp_path / "staged").iterdir() if d.is_dir()]


def test_only_rejects_are_staged_with_raw_fields(spark, tmp_path):
    _, judged = _judge(_zone(spark))
    staged = stage_judged(judged, f"{tmp_path}/staged")
    assert {(r.outcome, r.raw is None) for r in staged.collect()} == {("kept", True), ("rejected", False)}


def test_only_records_of_wanted_files_are_dealt(spark, monkeypatch):
    z = _zone(spark, extra_files=[(2, "raw/notes", "n.csv", None, "a", ["x"] * 50)])
    dealt = []
    monkeypatch.setattr(R, "spread", lambda records: dealt.append(records.count()) or records)
    _judge(z)
    assert dealt and max(dealt) == len(ROWS)
