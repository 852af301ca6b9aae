"""Consolidate periodic snapshot files whose headers drift into one history.

Each snapshot file's header is renamed through an alias map and matched to
the target columns *per file*, giving one position per target column.
Records of all files are then typed in a single projection
(``get(raw, position - 1)``), so the plan has one scan and one shuffle (the
keep-first deduplication) no matter how many files or header variants land.

The default specification is the yearly player snapshot layout; every name,
alias, fill and key is a field of :class:`SnapshotSpec`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sluice.functions.csvtext import field_value, header_names
from sluice.functions.typing import DOUBLE_RE, LONG_RE
from sluice.operators.files import file_catalog, season_from_name
from sluice.operators.records import SNAPSHOT_PREFIX, parsed_records, snapshot_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotSpec:
    """What a snapshot feed looks like and how it is consolidated."""

    targets: tuple[str, ...] = (
        "sofifa_id", "short_name", "overall", "potential", "value_eur",
        "wage_eur", "age", "club_name", "nationality_name",
    )
    # Legacy header names and their current names (exact, case-sensitive).
    aliases: tuple[tuple[str, str], ...] = (
        ("club", "club_name"),
        ("nationality", "nationality_name"),
        ("contract_valid_until", "contract_valid_until"),
    )
    key_column: str = "sofifa_id"
    integer_columns: tuple[str, ...] = ("sofifa_id", "overall", "potential", "age")
    money_columns: tuple[str, ...] = ("value_eur", "wage_eur")
    text_fills: tuple[tuple[str, str], ...] = (("club_name", "Free Agent"),)
    period_column: str = "fifa_year"
    dedup_keys: tuple[str, ...] = ("sofifa_id", "fifa_year", "club_name")
    folder_prefix: str = SNAPSHOT_PREFIX
    extension: str = ".csv"
    delimiter: str = ","
    compared_columns: tuple[str, ...] = field(default=(
        "short_name", "overall", "potential", "value_eur", "wage_eur", "age", "nationality_name",
    ))

    @property
    def output_columns(self) -> tuple[str, ...]:
        return self.targets + (self.period_column,)


DEFAULT_SPEC = SnapshotSpec()


def rename_expr(names: Column, spec: SnapshotSpec) -> Column:
    def rename(n: Column) -> Column:
        out = None
        for old, new in spec.aliases:
            out = F.when(n == old, F.lit(new)) if out is None else out.when(n == old, F.lit(new))
        return out.otherwise(n) if out is not None else n

    return F.transform(names, rename)


def snapshot_layout(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per snapshot file: names, renamed names, whether it is kept,
    its period, a collision flag and ``pos_<target>`` (0 when absent)."""
    files = snapshot_files(file_catalog(landed_files), spec.folder_prefix, spec.extension)
    names = F.when(F.col("header").isNotNull(), header_names(F.col("header"), spec.delimiter))
    files = (
        files.withColumn("names", names)
        .withColumn("renamed", rename_expr(F.col("names"), spec))
        .withColumn("kept", F.coalesce(F.array_contains("renamed", spec.key_column), F.lit(False)))
        .withColumn(spec.period_column, season_from_name(F.col("file_name")))
        .withColumn("collides", F.coalesce(F.size(F.array_distinct("renamed")) < F.size("renamed"), F.lit(False)))
    )
    for t in spec.targets:
        files = files.withColumn(f"pos_{t}", F.coalesce(F.array_position("renamed", F.lit(t)), F.lit(0)).cast("int"))
    return files


def rename_aliases(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Every snapshot header column with its name after the alias map.

    Files whose renamed names collide are logged as errors with the names.
    """
    layout = snapshot_layout(landed_files, spec).where(F.col("names").isNotNull())
    report_collisions(layout, spec)
    return layout.select(
        "file_id", F.posexplode(F.arrays_zip("names", "renamed")).alias("pos", "z")
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.names").alias("column_name"),
        F.col("z.renamed").alias("renamed"),
    )


def collisions(layout: DataFrame) -> DataFrame:
    """Files whose renamed header repeats a name, with the original names involved."""
    pairs = layout.where("collides").select(
        "file_id", "file_name", F.posexplode(F.arrays_zip("names", "renamed")).alias("pos", "z")
    )
    return (
        pairs.groupBy("file_id", "file_name", F.col("z.renamed").alias("renamed"))
        .agg(F.collect_list("z.names").alias("names"))
        .where(F.size("names") > 1)
    )


def report_collisions(layout: DataFrame, spec: SnapshotSpec, raise_error: bool = False) -> None:
    for r in collisions(layout).toLocalIterator():
        msg = f"file {r.file_id} ({r.file_name}): columns {list(r.names)} all become {r.renamed!r}"
        if raise_error:
            raise ValueError(msg)
        log.error(msg)


def project_targets(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """For each snapshot file with a header: targets it carries and names it drops."""
    targets = F.array(*[F.lit(t) for t in spec.targets])
    layout = snapshot_layout(landed_files, spec).where(F.col("names").isNotNull())
    return layout.select(
        "file_id",
        F.filter(targets, lambda t: F.array_contains("renamed", t)).alias("present"),
        F.filter("renamed", lambda n: ~F.array_contains(targets, n)).alias("dropped"),
    )


def skip_keyless_files(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Which snapshot files take part: those whose renamed header has the key column.

    Warns for each skipped file and fails when none is kept.
    """
    kept_layout(landed_files, spec)
    return snapshot_layout(landed_files, spec).select("file_id", "file_name", "kept")


def pad_missing_columns(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """For each kept file, the targets it lacks (filled with nulls on consolidation)."""
    targets = F.array(*[F.lit(t) for t in spec.targets])
    layout = snapshot_layout(landed_files, spec).where("kept")
    return layout.select("file_id", F.filter(targets, lambda t: ~F.array_contains("renamed", t)).alias("padded"))


def kept_layout(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, check: bool = True) -> DataFrame:
    """Layout rows of kept files; warns for each skipped file and fails when none is kept."""
    layout = snapshot_layout(landed_files, spec)
    if check:
        # One small job over file metadata.
        summary = layout.agg(
            F.count_if("kept").alias("kept"),
            F.count_if(~F.col("kept")).alias("skipped"),
            F.count_if(F.col("kept") & F.col("collides")).alias("colliding"),
        ).first()
        if summary.skipped:
            for r in layout.where("NOT kept").select("path").toLocalIterator():
                log.warning("skipping snapshot file %s: no %r column", r.path, spec.key_column)
        if not summary.kept:
            raise ValueError(f"no snapshot file with a {spec.key_column!r} column to consolidate")
        if summary.colliding:
            report_collisions(layout.where("kept"), spec, raise_error=True)
    return layout.where("kept")


def _integer(v: Column, name: str) -> Column:
    return F.when(v.rlike(LONG_RE), F.coalesce(
        v.try_cast("bigint"), F.raise_error(F.concat(F.lit(f"not a 64-bit integer in {name}: "), v)).cast("bigint")))


def _number(v: Column, name: str) -> Column:
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(v.rlike(DOUBLE_RE), v.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric value in {name}: "), v)).cast("double"))
    )


def stacked_rows(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC,
                 check: bool = True, order_columns: tuple[str, ...] = ("folder", "file_name")) -> DataFrame:
    """All records of kept snapshot files, stacked by column name and typed.

    Over-long records are dropped, short ones padded with nulls, blank ones
    skipped.  Integer columns are null where the text is no integer: a record
    that lost one field and gained another is as wide as its header, and its
    row is left to the quality rules.  An integer beyond 64 bits fails the
    job, as does text in a money column, which holds doubles as written.
    ``order_columns`` are file columns carried along for ordering.
    """
    layout = kept_layout(landed_files, spec, check)
    carried = ["file_id", "names", spec.period_column, *order_columns] + [f"pos_{t}" for t in spec.targets]
    recs = parsed_records(file_records, layout.select(*dict.fromkeys(carried)), delimiter=spec.delimiter)
    recs = recs.where(F.col("n_fields") <= F.col("n_names"))
    cols = []
    for t in spec.targets:
        v = field_value(F.col("raw"), F.col(f"pos_{t}"))
        if t in spec.integer_columns:
            v = _integer(v, t)
        elif t in spec.money_columns:
            v = _number(v, t)
        cols.append(v.alias(t))
    return recs.select("file_id", "record_no", *cols, F.col(spec.period_column), *order_columns)


def fill_values(stacked: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Text fills, then money: null to 0 and truncation toward zero.

    An infinite money value fails the job instead of being stored.
    """
    out = stacked
    for c, default in spec.text_fills:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(default)))
    for c in spec.money_columns:
        v = F.col(c)
        checked = F.when(
            F.isnan(v) | (F.abs(v) == float("inf")),
            F.raise_error(F.concat(F.lit(f"non-finite value in {c}: "), v.cast("string"))).cast("double"),
        ).otherwise(v)
        out = out.withColumn(c, F.coalesce(checked, F.lit(0.0)).cast("bigint"))
    return out


def keep_first(rows: DataFrame, keys, order) -> DataFrame:
    """First row per key (nulls equal) under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key holding a large share of rows sends at most one
    row per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def file_order(spec: SnapshotSpec = DEFAULT_SPEC):
    return [F.col("folder"), F.col("file_name"), F.col("record_no")]


@dataclass
class Consolidation:
    """A consolidated history with observed row counts before and after dedup.

    The counts are filled in by the first action on ``rows``.
    """

    rows: DataFrame
    before: Observation
    after: Observation

    def dedup_report(self) -> dict:
        b = self.before.get.get("rows", 0)
        a = self.after.get.get("rows", 0)
        return {"rows_before": b, "rows_after": a, "rows_removed": b - a}


def consolidate(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> Consolidation:
    before, after = Observation("stacked"), Observation("kept")
    stacked = stacked_rows(landed_files, file_records, spec).observe(before, F.count(F.lit(1)).alias("rows"))
    filled = fill_values(stacked, spec)
    kept = keep_first(filled, spec.dedup_keys, file_order(spec))
    rows = kept.select(*spec.output_columns).observe(after, F.count(F.lit(1)).alias("rows"))
    return Consolidation(rows, before, after)


def consolidate_snapshots(landed_files: DataFrame, file_records: DataFrame,
                          spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The deduplicated history: one row per (player, season, club), first in file order."""
    return consolidate(landed_files, file_records, spec).rows


def union_by_name(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    return stacked_rows(landed_files, file_records, spec, order_columns=()).select(
        "file_id", "record_no", *spec.output_columns
    )


def fill_text(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    stacked = stacked_rows(landed_files, file_records, spec, order_columns=())
    cols = [F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in spec.text_fills]
    return stacked.select("file_id", "record_no", *cols)


def fill_and_truncate(landed_files: DataFrame, file_records: DataFrame,
                      spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    stacked = stacked_rows(landed_files, file_records, spec, order_columns=())
    filled = fill_values(stacked.select("file_id", "record_no", *spec.money_columns),
                         SnapshotSpec(text_fills=(), money_columns=spec.money_columns))
    return filled


def dedup_keep_first(landed_files: DataFrame, file_records: DataFrame,
                     spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Winner (file_id, record_no) per key, first by folder, file name and record number."""
    stacked = stacked_rows(landed_files, file_records, spec)
    filled = stacked
    for c, d in spec.text_fills:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(d)))
    kept = keep_first(filled, spec.dedup_keys, file_order(spec))
    return kept.select("file_id", "record_no", *spec.dedup_keys)


def _filled_keys(stacked: DataFrame, spec: SnapshotSpec) -> list[Column]:
    fills = dict(spec.text_fills)
    return [F.coalesce(F.col(k), F.lit(fills[k])).alias(k) if k in fills else F.col(k) for k in spec.dedup_keys]


def dedup_stats(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows before and after keep-first deduplication, in one pass over the stack.

    Rows per key are counted with a partial (map-side) aggregate; the number
    of keys is the number of rows kept.
    """
    stacked = stacked_rows(landed_files, file_records, spec, order_columns=())
    per_key = stacked.groupBy(*_filled_keys(stacked, spec)).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def dedup_conflicts(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys with duplicates, and whether any duplicate differs from the kept row.

    The kept row is one of its group's rows, so some row differs from it
    exactly when the group holds more than one distinct combination of the
    compared values (nulls equal).  Both steps are partial aggregates, so a
    key holding a large share of rows is combined map-side, never sorted in
    one task.
    """
    filled = fill_values(stacked_rows(landed_files, file_records, spec, order_columns=()), spec)
    combos = filled.groupBy(*spec.dedup_keys, *spec.compared_columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        combos.groupBy(*spec.dedup_keys)
        .agg(F.sum("n").cast("bigint").alias("rows"), (F.count(F.lit(1)) > 1).alias("conflicting"))
        .where(F.col("rows") > 1)
    )


def season_coverage(landed_files: DataFrame, file_records: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per season: kept files, stacked rows, kept rows, fill-value rows and distinct players.

    Kept rows are one per distinct key, so the season figures come from a
    per-key count (partial aggregate) without running the dedup window.
    """
    p = spec.period_column
    files = kept_layout(landed_files, spec).groupBy(p).agg(F.count(F.lit(1)).alias("files"))
    stacked = stacked_rows(landed_files, file_records, spec, check=False, order_columns=())
    per_key = stacked.groupBy(*_filled_keys(stacked, spec)).agg(F.count(F.lit(1)).alias("n"))
    club, free_agent = spec.text_fills[0]
    per_season = per_key.groupBy(p).agg(
        F.sum("n").cast("bigint").alias("rows_stacked"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col(club) == free_agent).alias("free_agent_rows"),
        F.count_distinct(spec.key_column).alias("players"),
    )
    return (
        files.alias("f")
        .join(per_season.alias("s"), F.col(f"f.{p}").eqNullSafe(F.col(f"s.{p}")), "left")
        .select(
            F.col(f"f.{p}").alias(p),
            F.col("f.files"),
            F.coalesce(F.col("s.rows_stacked"), F.lit(0)).cast("bigint").alias("rows_stacked"),
            F.coalesce(F.col("s.rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
            F.coalesce(F.col("s.free_agent_rows"), F.lit(0)).cast("bigint").alias("free_agent_rows"),
            F.coalesce(F.col("s.players"), F.lit(0)).cast("bigint").alias("players"),
        )
    )


def sorted_preview(history: DataFrame, n: int = 10, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The first ``n`` rows by player and season (nulls last), ranked 1..n.

    A top-k: Spark keeps ``n`` rows per task and merges them, never sorting
    the whole history.
    """
    order = [F.col("sofifa_id").asc_nulls_last(), F.col(spec.period_column).asc_nulls_last(),
             F.col("club_name").asc_nulls_last()]
    top = history.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "sofifa_id", "short_name", spec.period_column, "overall", "club_name", "value_eur",
    )


def table_shape(history: DataFrame) -> DataFrame:
    """Row and column counts of a table."""
    return history.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.lit(len(history.columns)).cast("bigint").alias("total_columns")
    )


def header_drift(landed_files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """How each snapshot feed's header changes from one season's file to the next.

    One row per kept snapshot file: its feed folder, season, the renamed
    columns it adds and drops against the feed's previous file (by season,
    then file name), and whether its column order differs although the
    column set is the same.  Works on file metadata only.
    """
    p = spec.period_column
    layout = kept_layout(landed_files, spec, check=False)
    w = Window.partitionBy("folder").orderBy(F.col(p).asc_nulls_last(), "file_name")
    prev = F.lag("renamed").over(w)
    with_prev = layout.select("file_id", "folder", "file_name", p, "renamed", prev.alias("previous"))
    empty = F.array().cast("array<string>")
    return with_prev.select(
        "file_id", "folder", "file_name", p,
        F.coalesce(F.array_except("renamed", "previous"), empty).alias("added"),
        F.coalesce(F.array_except("previous", "renamed"), empty).alias("dropped"),
        F.coalesce(
            (F.array_sort("renamed") == F.array_sort("previous")) & (F.col("renamed") != F.col("previous")),
            F.lit(False),
        ).alias("reordered"),
    )
