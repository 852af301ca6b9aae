"""Streams stopped mid-way and restarted give exactly the batch results."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import files as Fi
from sluice.operators import snapshots as S
from sluice.operators import uploads as U
from sluice.session import work_folder
from sluice.streaming.inventory import InventoryStream
from sluice.streaming.queue import ArrivalQueue
from sluice.streaming.snapshots import SnapshotStream
from sluice.streaming.uploads import UploadStream, settled_tables
from tests.landing import landing
from tests.test_uploads import ROWS, TARGET


def _queue(spark, z, root, slots=3):
    queue = ArrivalQueue(spark, f"{root}/queue")
    assert queue.add(z.landed_files, z.file_records, least_slots=slots) >= slots - 1
    return queue


def _zone(spark):
    return landing(spark, [
        (1, "inbox/payments", "p1.csv", "payments", "id,amount,note", ROWS),
        (2, "inbox/payments", "p2.csv", "payments", "amount;id;NOTE", ["3;10;x", "x;11;y"]),
        (3, "inbox/payments", "p3.csv", "payments", "id", ["12"]),
        (4, "raw/players/f", "players_15.csv", None, "sofifa_id,club,overall", ["1,A,50", "1,A,60", "2,,70"]),
        (5, "raw/players/f", "players_16.csv", None, "sofifa_id,club_name,overall", ["1,A,51", "3,B,1"]),
        (6, "raw/players/f", "players_15 (1).csv", None, "sofifa_id,club,overall", ["1,A,99", "4,C,2"]),
    ], TARGET)


def test_upload_stream_resumes_without_loss_or_repeats(spark):
    z = _zone(spark)
    root = work_folder(spark, "test_streaming")
    queue = _queue(spark, z, root)
    tables = U.collect_target_tables(U.target_schema_table(z.landed_files, z.file_records, z.target_columns))
    stream = UploadStream(spark, queue, tables, f"{root}/load")
    stream.run(stop_after_batches=1)
    stream.run()
    got = sorted(tuple(r) for r in stream.outcomes().select("file_id", "record_no", "target_table", "outcome").collect())
    want = sorted(tuple(r) for r in U.record_outcomes(U.judged_records(z.landed_files, z.file_records, tables)).collect())
    assert got == want
    kept = stream.table("payments").count()
    assert kept == len([w for w in want if w[3] == "kept"])
    counts = {r.target_table: (r.kept, r.rejected, r.refused) for r in stream.running_counts().collect()}
    assert counts == {"payments": (kept, len([w for w in want if w[3] == "rejected"]), 1)}


def test_upload_stream_caches_nothing(spark, monkeypatch):
    z, root = _zone(spark), work_folder(spark, "test_streaming")
    queue = _queue(spark, z, root)
    tables = U.collect_target_tables(U.target_schema_table(z.landed_files, z.file_records, z.target_columns))
    cached = []
    monkeypatch.setattr(type(z.file_records), "persist", lambda df, *level: cached.append(df) or df)
    stream = UploadStream(spark, queue, tables, f"{root}/load")
    stream.run()
    assert stream.outcomes().count() > 0 and not cached


def test_snapshot_stream_keeps_first_arrival(spark):
    z = _zone(spark)
    root = work_folder(spark, "test_streaming")
    queue = _queue(spark, z, root)
    stream = SnapshotStream(spark, queue, f"{root}/snap")
    stream.run(stop_after_batches=2)
    stream.run()
    got = {(r.sofifa_id, r.fifa_year, r.club_name): r.overall for r in stream.history().collect()}
    # Arrival order is file 4, 5, 6: file 6 (season 2015 again) arrives last and changes nothing it repeats.
    assert got == {(1, 2015, "A"): 50, (2, 2015, "Free Agent"): 70, (1, 2016, "A"): 51, (3, 2016, "B"): 1,
                   (4, 20151, "C"): 2, (1, 20151, "A"): 99}
    batch = S.stacked_rows(z.landed_files, z.file_records, check=False, order_columns=("landed_at",))
    first = S.keep_first(S.fill_values(batch), S.DEFAULT_SPEC.dedup_keys,
                         [F.col("landed_at"), F.col("file_id"), F.col("record_no")])
    assert sorted(tuple(r) for r in stream.history().collect()) == sorted(
        tuple(r) for r in first.select(*S.DEFAULT_SPEC.output_columns).collect())


def test_inventory_stream_equals_batch(spark):
    z = _zone(spark)
    root = work_folder(spark, "test_streaming")
    queue = _queue(spark, z, root)
    stream = InventoryStream(spark, queue, f"{root}/inv")
    stream.run(stop_after_batches=1)
    stream.run()
    assert sorted(stream.inventory().collect()) == sorted(Fi.folder_inventory(z.landed_files).collect())


def test_tables_count_from_their_first_readable_file(spark):
    target = [(t, "id", 1, "long", True, None) for t in ("payments", "refunds", "absent")]
    z = landing(spark, [(1, "inbox/payments", "p.csv", "payments", "id", ["1", "x"]),
                        (2, "inbox/refunds", "r.csv", "refunds", "id", []), (3, "inbox/absent", "a.csv", "absent", None, [])], target)
    root = work_folder(spark, "test_counts")
    stream = UploadStream(spark, _queue(spark, z, root), settled_tables(spark, z, f"{root}/load"), f"{root}/load")
    stream.run()
    assert {tuple(r) for r in stream.running_counts().collect()} == {("payments", 1, 1, 0), ("refunds", 0, 0, 0)}


def test_later_files_join_a_stream_that_was_stopped(spark):
    z, root = _zone(spark), work_folder(spark, "test_streaming")
    early = z.landed_files.where("file_id IN (1, 4)")
    queue = ArrivalQueue(spark, f"{root}/queue")
    queue.add(early, z.file_records)
    stream = UploadStream(spark, queue, settled_tables(spark, z, f"{root}/load"), f"{root}/load")
    assert stream.run(stop=lambda: True) == 0 and stream.outcomes().count() == 0
    assert queue.add(z.landed_files, z.file_records) > 0
    assert queue.add(z.landed_files, z.file_records) == 0  # all are queued
    stream.run()
    want = U.record_outcomes(U.judged_records(z.landed_files, z.file_records, stream.tables))
    assert sorted(map(tuple, stream.outcomes().collect())) == sorted(map(tuple, want.collect()))
    assert stream.run() == 0


def test_micro_batches_read_their_own_slots_and_seasons(spark):
    z, root = _zone(spark), work_folder(spark, "test_streaming")
    queue = _queue(spark, z, root)
    stream = SnapshotStream(spark, queue, f"{root}/snap")
    stream.run()
    last = queue.listed().where("file_id = 6")
    slot = last.first().slot
    read = [f for f in queue.records_of(last).inputFiles() if "/records/" in f]
    assert read and all(f"/slot={slot}/" in f for f in read)
    plan = stream.seen_keys([2016], 9)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "fifa_year" in plan.split("PartitionFilters:")[1].split("]")[0]
