import pytest
from pyspark.errors import PySparkException

from sluice.operators import snapshots as S
from tests.landing import landing

# Made-up player snapshots: legacy headers, a repeated key, missing values.
P15 = [
    "1,A. One,80,1000.9,10,25,Reds,Chile",
    "1,A. Later,81,2000,20,25,Reds,Chile",
    "1,A. One,80,1000,10,25,Blues,Chile",
    "2,B. Two,70,,-1.9,30,,Peru",
    "2,B. Later,71,5,5,30,Free Agent,Peru",
    "",
    "3,Too,Many,1,1,1,1,1,extra",
]
P22 = [
    "Reds,1,A. One,85,90,180",
    "N/A,3,C. Three,60,75,175",
    "NA,4,D. Short",
]
H15 = "sofifa_id,short_name,overall,value_eur,wage_eur,age,club,nationality"
H22 = "club_name,sofifa_id,short_name,overall,potential,height_cm"


def _zone(spark, extra=()):
    return landing(spark, [
        (1, "raw/players/feed", "players_15.csv", None, "\ufeff" + H15, P15),
        (2, "raw/players/feed", "players_22.csv", None, H22, P22),
        (3, "raw/players/feed", "teams_21.csv", None, "team_id,name", ["1,x"]),
        (4, "raw/players/feed", "players_23.csv", None, None, []),
        *extra,
    ])


def test_consolidation_follows_file_and_line_order(spark):
    z = _zone(spark)
    rows = S.consolidate_snapshots(z.landed_files, z.file_records).collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    want = sorted([
        (1, "A. One", 80, None, 1000, 10, 25, "Reds", "Chile", 2015),
        (1, "A. One", 80, None, 1000, 10, 25, "Blues", "Chile", 2015),
        (2, "B. Two", 70, None, 0, -1, 30, "Free Agent", "Peru", 2015),
        (1, "A. One", 85, 90, 0, 0, None, "Reds", None, 2022),
        (3, "C. Three", 60, 75, 0, 0, None, "Free Agent", None, 2022),
        (4, "D. Short", None, None, 0, 0, None, "Free Agent", None, 2022),
    ], key=repr)
    assert got == want


def test_dedup_stats_and_idempotence(spark):
    z = _zone(spark)
    stats = S.dedup_stats(z.landed_files, z.file_records).first()
    assert (stats.rows_before, stats.rows_after, stats.rows_removed) == (8, 6, 2)
    history = S.consolidate_snapshots(z.landed_files, z.file_records)
    again = S.keep_first(history.withColumn("folder", history.short_name).withColumn("file_name", history.short_name)
                         .withColumn("record_no", history.sofifa_id), S.DEFAULT_SPEC.dedup_keys, S.file_order())
    assert again.count() == history.count()


def test_layout_reports(spark):
    z = _zone(spark)
    kept = {r.file_id: r.kept for r in S.skip_keyless_files(z.landed_files).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: False}
    padded = {r.file_id: r.padded for r in S.pad_missing_columns(z.landed_files).collect()}
    assert padded[1] == ["potential"]
    assert padded[2] == ["value_eur", "wage_eur", "age", "nationality_name"]
    present = {r.file_id: (r.present, r.dropped) for r in S.project_targets(z.landed_files).collect()}
    assert present[2] == (["sofifa_id", "short_name", "overall", "potential", "club_name"], ["height_cm"])


@pytest.mark.parametrize("name,year", [
    ("players_15.csv", 2015), ("players 16.csv", 2016), ("players_2015.csv", 202015),
    ("players_15_v2.csv", 20152), ("players_15 (1).csv", 20151), ("players.csv", None),
    ("p" + "9" * 30 + ".csv", None),
])
def test_season_from_file_name(spark, name, year):
    z = landing(spark, [(1, "raw/players/f", name, None, "a", [])])
    from sluice.operators.files import period_from_filename

    assert period_from_filename(z.landed_files).first().fifa_year == year


def test_fails_without_any_kept_file(spark):
    z = landing(spark, [(1, "raw/players/f", "teams_21.csv", None, "team_id", ["1"])])
    with pytest.raises(ValueError, match="no snapshot file"):
        S.consolidate_snapshots(z.landed_files, z.file_records)


def test_text_in_an_integer_column_is_null(spark):
    # Made-up record: it lost its last field and gained another.
    z = landing(spark, [(1, "raw/players/f", "players_20.csv", None, "club_name,age,sofifa_id", ["Reds,20,7", "Blues,x1,surplus"])])
    rows = S.consolidate_snapshots(z.landed_files, z.file_records).select("sofifa_id", "age", "club_name").collect()
    assert {tuple(r) for r in rows} == {(7, 20, "Reds"), (None, None, "Blues")}


def test_fails_on_text_money(spark):
    z = landing(spark, [(1, "raw/players/f", "players_15.csv", None, "sofifa_id,value_eur", ["1,abc"])])
    with pytest.raises(PySparkException, match="non-numeric value in value_eur"):
        S.consolidate_snapshots(z.landed_files, z.file_records).collect()


def test_fails_on_infinite_money(spark):
    z = landing(spark, [(1, "raw/players/f", "players_15.csv", None, "sofifa_id,wage_eur", ["1,1e999"])])
    with pytest.raises(PySparkException, match="non-finite"):
        S.consolidate_snapshots(z.landed_files, z.file_records).collect()


def test_fails_on_colliding_renames(spark):
    z = landing(spark, [(1, "raw/players/f", "players_15.csv", None, "sofifa_id,club,club_name", ["1,a,b"])])
    with pytest.raises(ValueError, match="club_name"):
        S.consolidate_snapshots(z.landed_files, z.file_records)


def test_conflicts_and_coverage(spark):
    z = _zone(spark)
    conflicts = {(r.sofifa_id, r.fifa_year, r.club_name): (r.rows, r.conflicting)
                 for r in S.dedup_conflicts(z.landed_files, z.file_records).collect()}
    assert conflicts == {(1, 2015, "Reds"): (2, True), (2, 2015, "Free Agent"): (2, True)}
    cov = {r.fifa_year: tuple(r)[1:] for r in S.season_coverage(z.landed_files, z.file_records).collect()}
    assert cov == {2015: (1, 5, 3, 1, 2), 2022: (1, 3, 3, 2, 3)}


def test_sorted_preview_ranks_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, "n", 1, None, "c", 0), (2, "b", 1, 2015, "c", 0), (1, "a", 1, 2016, "c", 0), (1, "a", 1, None, "c", 0)],
        "sofifa_id bigint, short_name string, overall bigint, fifa_year bigint, club_name string, value_eur bigint",
    )
    rows = S.sorted_preview(df, 3).collect()
    assert [(r.rank, r.sofifa_id, r.fifa_year) for r in rows] == [(1, 1, 2016), (2, 1, None), (3, 2, 2015)]
