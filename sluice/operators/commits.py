"""The commit log of a streaming load: what is committed, replayed or still due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.joins import join_small


def committed_files(load_commits: DataFrame) -> DataFrame:
    """Distinct file ids with any commit, whatever the batch or repeated lines."""
    return load_commits.select("file_id").distinct()


def commit_replays(load_commits: DataFrame) -> DataFrame:
    """Files committed in more than one micro-batch (repeated identical lines count once)."""
    return (
        load_commits.groupBy("file_id")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.min("committed_at").cast("timestamp_ntz").alias("first_committed"),
            F.max("committed_at").cast("timestamp_ntz").alias("last_committed"),
        )
        .where(F.col("batches") > 1)
    )


def late_uploads(landed_files: DataFrame, load_commits: DataFrame) -> DataFrame:
    """Uncommitted readable uploads that landed before the latest committed file."""
    committed = committed_files(load_commits)
    uploads = landed_files.where(
        F.col("target_table").isNotNull() & F.col("on_disk") & F.coalesce(F.col("size_bytes") != 0, F.lit(True))
    )
    latest = join_small(landed_files.select("file_id", "landed_at"), committed, "file_id", "left_semi").agg(
        F.max("landed_at")
    ).collect()[0][0]
    pending = uploads.join(committed, "file_id", "left_anti")
    if latest is None:
        return pending.where(F.lit(False)).select("file_id", "target_table", F.col("landed_at").cast("timestamp_ntz"))
    return pending.where(F.col("landed_at") < F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz")).select(
        "file_id", "target_table", F.col("landed_at").cast("timestamp_ntz").alias("landed_at")
    )
