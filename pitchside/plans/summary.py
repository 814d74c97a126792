"""Season summary per player, position, season and team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import BIG_HAUL_POINTS, BLANK_MAX_POINTS, HUGE_HAUL_POINTS
from pitchside.sources.tables import read_raw

SUMMARY_KEYS = ["player_name", "position", "season", "team_name"]


def player_summary(staged: DataFrame) -> DataFrame:
    """One row per player, position, season and team over appearances.

    A single partial-then-final aggregate; a player who changes team gets a row per team.
    """
    pts = F.col("total_points")
    agg = appearances(staged).groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.sum(pts).alias("total_points"),
        F.avg(pts).alias("avg_points_per_game"),
        F.sum("minutes").alias("total_minutes"),
        F.avg("minutes").alias("avg_minutes_per_game"),
        F.sum("goals_scored").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("clean_sheets").alias("total_clean_sheets"),
        F.stddev_samp(pts).alias("points_consistency"),
        F.min(pts).alias("worst_performance"),
        F.max(pts).alias("best_performance"),
        F.avg("player_value").alias("avg_value"),
        F.avg("ownership_percent").alias("avg_ownership"),
        F.count_if(pts <= BLANK_MAX_POINTS).alias("blanks"),
        F.count_if(pts >= BIG_HAUL_POINTS).alias("big_hauls"),
        F.count_if(pts >= HUGE_HAUL_POINTS).alias("huge_hauls"),
    )
    return agg.select(
        *SUMMARY_KEYS,
        "games_played", "total_points", "avg_points_per_game", "total_minutes", "avg_minutes_per_game",
        "total_goals", "total_assists",
        (F.col("total_goals") + F.col("total_assists")).alias("total_goal_contributions"),
        "total_clean_sheets", "points_consistency", "worst_performance", "best_performance",
        "avg_value", "avg_ownership", "blanks", "big_hauls", "huge_hauls",
        (F.col("blanks") / F.col("games_played")).alias("blank_rate"),
        (F.col("big_hauls") / F.col("games_played")).alias("big_haul_rate"),
    )


def run_player_summary(spark: SparkSession, tables: str) -> DataFrame:
    return player_summary(stage_gameweeks(read_raw(spark, tables)))
