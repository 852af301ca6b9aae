"""Club views of the consolidated player history: squads per season and spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FREE_AGENT = "Free Agent"


def club_spells(history: DataFrame) -> DataFrame:
    """Each player's unbroken runs of seasons at one club.

    Seasons of one run keep the same distance to their row number, which
    names the run; a missing season starts a new one.
    """
    rows = history.where("sofifa_id IS NOT NULL AND fifa_year IS NOT NULL")
    number = F.row_number().over(Window.partitionBy("sofifa_id", "club_name").orderBy("fifa_year"))
    return rows.withColumn("run", F.col("fifa_year") - number).groupBy("sofifa_id", "club_name", "run").agg(
        F.min("fifa_year").alias("first_year"), F.max("fifa_year").alias("last_year"),
        F.min_by("value_eur", "fifa_year").alias("first_value_eur"),
        F.max_by("value_eur", "fifa_year").alias("last_value_eur"), F.max("overall").alias("best_overall"),
    ).drop("run")


def club_seasons(history: DataFrame, free_agent: str = FREE_AGENT) -> DataFrame:
    """Per season and club: squad size, value, wages, top player, and who joined or left.

    Every row also counts toward the next season as a player the club had
    before, so one aggregation compares both seasons without a self-join.
    """
    rows = history.where("sofifa_id IS NOT NULL AND fifa_year IS NOT NULL").where(F.col("club_name") != free_agent)
    now = F.struct(F.col("fifa_year"), F.lit(True).alias("now"))
    later = F.struct((F.col("fifa_year") + 1).alias("fifa_year"), F.lit(False).alias("now"))
    player = rows.select("sofifa_id", "club_name", "value_eur", "wage_eur", F.explode(F.array(now, later)).alias("s")).groupBy(
        "s.fifa_year", "club_name", "sofifa_id").agg(
        F.max(F.when(F.col("s.now"), F.col("value_eur"))).alias("value"),
        F.max(F.when(F.col("s.now"), F.col("wage_eur"))).alias("wage"),
        F.max(F.when(~F.col("s.now"), F.col("value_eur"))).alias("value_before"),
        F.bool_or("s.now").alias("is_in"), F.bool_or(~F.col("s.now")).alias("was_in"))
    top = F.max(F.when(F.col("is_in"), F.struct("value", (-F.col("sofifa_id")).alias("id"))))
    seasons = player.groupBy("fifa_year", "club_name").agg(
        F.count_if("is_in").alias("players"), F.sum("value").alias("squad_value_eur"),
        F.sum("wage").alias("wage_bill_eur"), (-top["id"]).alias("top_player"),
        F.count_if(F.col("is_in") & ~F.col("was_in")).alias("players_joined"),
        F.count_if(F.col("was_in") & ~F.col("is_in")).alias("players_left"),
        (F.sum("value") - F.sum("value_before")).alias("value_change_eur"))
    return seasons.where("players > 0")
