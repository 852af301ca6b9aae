"""Approximate estimates stay within their stated error of exact values."""

import math

from pyspark.sql import functions as F

from sluice import jobs


def test_distinct_players_within_five_percent(spark, sf001):
    history = jobs.consolidate_snapshots(spark, sf001)
    exact = {r.fifa_year: r.n for r in history.groupBy("fifa_year").agg(F.count_distinct("sofifa_id").alias("n")).collect()}
    est = {r.fifa_year: r.players for r in jobs.approx_distinct_players_per_season(spark, sf001).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * max(n, 1), (year, est[year], n)


def test_quartiles_are_values_with_ranks_near_exact(spark, sf001):
    history = jobs.consolidate_snapshots(spark, sf001)
    values = {}
    for r in history.select("fifa_year", "value_eur").collect():
        values.setdefault(r.fifa_year, []).append(r.value_eur)
    for r in jobs.approx_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r.fifa_year])
        assert r.rows == len(vs)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vs)), (r.fifa_year, p)


def test_cardinality_within_five_percent(spark, sf001):
    exact = {(r.target_table, r.column_name): r.distinct_values
             for r in jobs.upload_column_profile(spark, sf001).collect()}
    for r in jobs.approx_column_cardinality(spark, sf001).collect():
        n = exact[(r.target_table, r.column_name)]
        assert abs(r.distinct_estimate - n) <= 0.05 * max(n, 1), (r.target_table, r.column_name)
