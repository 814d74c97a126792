"""How each player has scored against opponents like the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.asof import latest_before
from pitchside.plans.corrections import stored_once
from pitchside.plans.features import read_deliveries
from pitchside.plans.form import PLAYER_KEYS
from pitchside.plans.next_opponent import PLACE, next_opponent_strength, opponents_and_form
from pitchside.plans.staging import appearances, stage_gameweeks

SIMILAR_GAMES = 5


def faced_weakness(raw: DataFrame, names: DataFrame, form: DataFrame) -> DataFrame:
    """Appearances with the defensive weakness of the opponent as it stood before the gameweek, where that is known.

    ``names`` and ``form`` are those of ``opponents_and_form``.
    """
    names = names.filter(F.col("next_opponent").isNotNull()).select(
        *PLACE, F.col("team_id").alias("opponent_team"), F.col("next_opponent").alias("opponent")
    )
    apps = appearances(stage_gameweeks(raw, "league")).select(
        *PLAYER_KEYS, "league", "gameweek", "kickoff_time", "fixture_id", "player_id", "total_points", "minutes", "opponent_team"
    ).join(names, [*PLACE, "opponent_team"])
    form = form.select(
        F.col("next_opponent").alias("opponent"), "season", F.col("next_gameweek").alias("gameweek"), "kickoff_time", "fixture_id",
        F.col("opponent_defense_weakness").alias("weakness"),
    )
    by = ["opponent", "season"]
    known = latest_before(apps, form, by=by, at="gameweek", order=["kickoff_time", "fixture_id"], values=["weakness"])
    known = stored_once(known.filter(F.col("weakness").isNotNull()), "faced_weakness")
    return apps.join(known, [*by, "gameweek"])


def points_against_similar_opponents(raw: DataFrame) -> DataFrame:
    """For each feature row, the player's games so far against the opponents most like the next one.

    ``raw`` has one row per player and fixture.  A player has one feature row
    in a gameweek, so each game is compared with at most a season's gameweeks,
    however many players share a name.  Of equally similar games later ones
    come first.
    """
    names, form = opponents_and_form(raw)
    rows = next_opponent_strength(raw, names, form).select(*PLAYER_KEYS, "gameweek", "next_opponent", "opponent_defense_weakness")
    games = faced_weakness(raw, names, form).select(
        *PLAYER_KEYS, F.col("gameweek").alias("_played"), "kickoff_time", "fixture_id", "player_id", "total_points", "minutes", "weakness"
    )
    gap = F.round(F.abs(F.col("weakness") - F.col("opponent_defense_weakness")), 9)
    pairs = rows.filter(F.col("opponent_defense_weakness").isNotNull()).join(games, PLAYER_KEYS).filter(F.col("_played") <= F.col("gameweek")).withColumn("_gap", gap)
    key = [*PLAYER_KEYS, "gameweek"]
    latest_first = [F.col(c).desc_nulls_first() for c in ("_played", "kickoff_time", "fixture_id", "player_id")]
    nearest = F.row_number().over(Window.partitionBy(*key).orderBy("_gap", *latest_first))
    similar = pairs.withColumn("_nearest", nearest).filter(F.col("_nearest") <= SIMILAR_GAMES).groupBy(*key).agg(
        F.count(F.lit(1)).alias("similar_games"),
        F.avg("total_points").alias("avg_points_similar"),
        F.avg("minutes").alias("avg_minutes_similar"),
        F.max("_gap").alias("largest_gap"),
    )
    return rows.join(similar, key, "left").select(
        *key, "next_opponent", F.coalesce("similar_games", F.lit(0).cast("long")).alias("similar_games"),
        "avg_points_similar", "avg_minutes_similar", "largest_gap",
    )


def run_points_against_similar_opponents(spark: SparkSession, tables: str) -> DataFrame:
    return points_against_similar_opponents(read_deliveries(spark, tables))
