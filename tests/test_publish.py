from sluice.operators import snapshots as S
from sluice.session import work_folder
from tests.landing import landing
from tests.test_snapshots import H15, H22, P15, P22


def _zone(spark):
    return landing(spark, [
        (1, "raw/players/feed", "players_15.csv", None, H15, P15),
        (2, "raw/players/feed", "players_22.csv", None, H22, P22),
    ])


def test_header_drift(spark):
    z = landing(spark, [
        (1, "raw/players/f", "players_15.csv", None, "sofifa_id,club,age", []),
        (2, "raw/players/f", "players_16.csv", None, "sofifa_id,club_name,potential,age", []),
        (3, "raw/players/f", "players_17.csv", None, "age,potential,club_name,sofifa_id", []),
    ])
    got = {r.fifa_year: (r.added, r.dropped, r.reordered) for r in S.header_drift(z.landed_files).collect()}
    assert got == {2015: ([], [], False), 2016: (["potential"], [], False), 2017: ([], [], True)}


def test_failed_write_leaves_the_published_dataset(spark):
    import pytest
    from pyspark.sql import functions as F

    from sluice.session import work_folder
    from sluice.sinks.files import EmptyTableError, write_dataset

    path = f"{work_folder(spark, 'test_swap')}/table"
    write_dataset(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_dataset(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), path)
    with pytest.raises(EmptyTableError):
        write_dataset(spark.range(0), path)
    assert spark.read.parquet(path).count() == 3
    write_dataset(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7
