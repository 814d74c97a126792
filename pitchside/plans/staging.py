"""Staging: clean raw rows into typed, renamed, labelled rows.

``stage_gameweeks`` is a single filter and projection: no shuffle, and the key
filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import (
    appearance_type,
    flag_above,
    flag_below,
    home_away,
    match_result,
    zero_fill,
)
from pitchside.schema import NO_APPEARANCE, ZERO_FILLED_STATS
from pitchside.sources.tables import read_raw

REQUIRED_KEYS = ["name", "position", "team", "GW", "season"]


def require_keys(raw: DataFrame) -> DataFrame:
    """Keep rows whose name, position, team, gameweek and season are all present.

    Written as a conjunction of IS NOT NULL tests, which the Parquet scan takes
    as pushed filters (``dropna`` compiles to an expression it cannot push).
    """
    cond = F.col(REQUIRED_KEYS[0]).isNotNull()
    for key in REQUIRED_KEYS[1:]:
        cond = cond & F.col(key).isNotNull()
    return raw.filter(cond)


def stage_gameweeks(raw: DataFrame, *extra: str) -> DataFrame:
    """Cleaned rows: renamed keys, zero-filled statistics, venue, flags, band and result; then ``extra`` raw columns.

    Statistics and transfers that ``raw`` doesn't have are left out.
    """
    minutes = zero_fill("minutes")
    return require_keys(raw).select(
        F.col("name").alias("player_name"),
        F.col("element").alias("player_id"),
        "position",
        F.col("team").alias("team_name"),
        "season",
        F.col("GW").alias("gameweek"),
        F.col("fixture").alias("fixture_id"),
        "opponent_team",
        home_away("was_home").alias("home_away"),
        "kickoff_time",
        *[zero_fill(c).cast("double" if c in ("influence", "creativity", "threat", "ict_index") else "bigint").alias(c)
          for c in ZERO_FILLED_STATS if c in raw.columns],
        F.col("value").alias("player_value"),
        F.col("selected").alias("ownership_percent"),
        *[c for c in ("transfers_in", "transfers_out", "transfers_balance") if c in raw.columns],
        "team_h_score",
        "team_a_score",
        flag_above("minutes", 90).alias("has_invalid_minutes"),
        flag_below("total_points", 0).alias("has_negative_points"),
        appearance_type(minutes).alias("appearance_type"),
        match_result("was_home", "team_h_score", "team_a_score").alias("match_result"),
        *extra,
    )


def appearances(staged: DataFrame) -> DataFrame:
    """Rows where the player actually appeared (more than 15 minutes)."""
    return staged.filter(F.col("appearance_type") != NO_APPEARANCE)


def team_seasons(raw: DataFrame) -> DataFrame:
    """Per team and season from raw rows: squad size, gameweeks with rows, mean player points.

    Reads raw rows, so 0-minute and repeated rows count; NULL points are skipped.
    """
    return (
        raw.filter(F.col("team").isNotNull())
        .groupBy(F.col("team").alias("team_name"), "season")
        .agg(
            F.countDistinct("name").alias("squad_size"),
            F.countDistinct("GW").alias("gameweeks_played"),
            F.avg("total_points").alias("avg_team_points"),
        )
    )


def run_stage_gameweeks(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rows of the raw table under ``tables``."""
    return stage_gameweeks(read_raw(spark, tables))


def run_team_seasons(spark: SparkSession, tables: str) -> DataFrame:
    """Team-season overview of the raw table under ``tables``."""
    return team_seasons(read_raw(spark, tables))
