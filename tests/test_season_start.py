"""Forecasts for the first games of a season."""

import pytest
from pyspark.sql import functions as F

from pitchside.plans import season_start
from pitchside.sources.tables import read_raw


def test_players_are_followed_by_name(spark, tiny):
    raw = read_raw(spark, tiny)
    one = raw.filter("minutes > 20 AND total_points IS NOT NULL AND name IS NOT NULL AND position IS NOT NULL AND team IS NOT NULL").limit(1)
    # Made-up players: (season, id, name, gameweek, points, minutes)
    games = [("2020-21", 1, "Ann", 1, 4, 90), ("2020-21", 1, "Ann", 2, 8, 90), ("2020-21", 2, "Bo", 1, 3, 90), ("2020-21", 3, "bo", 1, 5, 90),
             ("2020-21", 4, "Cy", 1, 9, 0), ("2022-23", 5, "ANN", 1, 1, 90), ("2022-23", 6, "Bo", 1, 2, 90), ("2022-23", 7, "Cy", 1, 6, 90)]
    games += [("2023-24", 8, "Ann", gw, gw, 90) for gw in range(1, 8)] + [("2023-24", 8, "Ann", 1, 1, 90)]
    made = spark.createDataFrame([(*g, 100 * g[1] + g[3]) for g in games], "season string, element long, name string, GW long, total_points long, minutes long, fixture long")
    rows = made.crossJoin(one.drop(*made.columns)).select(*raw.columns)
    found = {(r.season, r.element): (r.last_season, r.last_games, r.last_avg_points, r.actual_points) for r in season_start.season_starts(rows).collect()}
    assert found == {
        ("2020-21", 1): (None, 0, None, 6.0), ("2020-21", 2): (None, 0, None, 3.0), ("2020-21", 3): (None, 0, None, 5.0),
        ("2022-23", 5): ("2020-21", 2, 6.0, 1.0), ("2022-23", 6): (None, 0, None, 2.0), ("2022-23", 7): ("2020-21", 0, None, 6.0),
        ("2023-24", 8): ("2022-23", 1, 1.0, 3.0),
    }


def test_forecasts_are_of_use_and_know_nothing_of_their_season(spark, small):
    raw = read_raw(spark, small)
    before = season_start.season_start_forecasts(raw).toPandas().set_index(["league", "season", "element"])
    assert before.prediction.notna().all() and not before.index.duplicated().any()
    mean = before[before.index.get_level_values("season") < "2023"].actual_points.mean()
    later = before[before.index.get_level_values("season") > "2023"]
    assert ((later.prediction - later.actual_points) ** 2).mean() <= 1.05 * ((mean - later.actual_points) ** 2).mean()
    last = F.col("season") == "2024-25"
    changed = raw.withColumn("total_points", F.when(last, F.col("total_points") * 3).otherwise(F.col("total_points")))
    after = season_start.season_start_forecasts(changed).toPandas().set_index(["league", "season", "element"])
    assert after.prediction.reindex(before.index).values == pytest.approx(before.prediction.values)
    assert not after.actual_points.reindex(before.index).equals(before.actual_points)
