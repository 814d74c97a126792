"""Opponent-id analysis.

Teams are named but opponents are numeric ids with no table linking the two.
These reports describe the ids and guess the mapping.  Rows without an
opponent id are ignored unless stated.  Every report is a partial-then-final
aggregate; distinct id sets per team are bounded by the league size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import share_pct, sorted_id_list
from pitchside.sources.tables import read_raw


def _opp():
    return F.col("opponent_team")


def with_opponent(raw: DataFrame) -> DataFrame:
    return raw.filter(_opp().isNotNull())


def opponent_coverage(raw: DataFrame) -> DataFrame:
    """Rows carrying an opponent id, their share, and the count and range of ids."""
    out = raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(_opp()).alias("records_with_opponent"),
        F.count_distinct(_opp()).cast("bigint").alias("unique_opponent_values"),
        F.min(_opp()).alias("min_opponent_id"),
        F.max(_opp()).alias("max_opponent_id"),
    )
    return out.select(
        "total_records",
        "records_with_opponent",
        share_pct("records_with_opponent", "total_records").alias("coverage_pct"),
        "unique_opponent_values",
        "min_opponent_id",
        "max_opponent_id",
    )


def opponents_by_season(raw: DataFrame) -> DataFrame:
    """Per season: distinct opponent ids, their range and the rows carrying one."""
    return with_opponent(raw).groupBy("season").agg(
        F.count_distinct(_opp()).cast("bigint").alias("unique_opponents"),
        F.min(_opp()).alias("min_id"),
        F.max(_opp()).alias("max_id"),
        F.count(F.lit(1)).alias("total_records"),
    )


def matchup_counts(raw: DataFrame) -> DataFrame:
    """Player-row counts per season, team, opponent id and venue."""
    return (
        with_opponent(raw)
        .groupBy("season", "team", "opponent_team", "was_home")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def venue_balance(raw: DataFrame) -> DataFrame:
    """Per team and season: distinct opponent ids overall, at home and away.

    Pre-aggregated to distinct (season, team, opponent, venue) before counting,
    so each distinct count works on a handful of rows per team.
    """
    pairs = with_opponent(raw).select("season", "team", "opponent_team", "was_home").distinct()
    return pairs.groupBy("season", "team").agg(
        F.count_distinct(_opp()).cast("bigint").alias("different_opponents"),
        F.count_distinct(F.when(F.col("was_home"), _opp())).cast("bigint").alias("home_opponents"),
        F.count_distinct(F.when(~F.col("was_home"), _opp())).cast("bigint").alias("away_opponents"),
    )


def candidate_team_ids(raw: DataFrame) -> DataFrame:
    """Each team's guessed id (alphabetical within league and season) beside the ids its rows show."""
    teams = raw.filter(F.col("team").isNotNull()).select("league", "season", "team").distinct()
    numbered = teams.select(
        "league",
        "season",
        "team",
        F.row_number().over(Window.partitionBy("league", "season").orderBy("team")).cast("bigint").alias(
            "expected_team_id"
        ),
    )
    seen = (
        with_opponent(raw)
        .filter(F.col("team").isNotNull())
        .groupBy("league", "season", "team")
        .agg(
            F.count_distinct(_opp()).cast("bigint").alias("opponent_ids_seen"),
            F.min(_opp()).alias("min_opp_id"),
            F.max(_opp()).alias("max_opp_id"),
        )
    )
    return numbered.join(seen, on=["league", "season", "team"], how="left").select(
        "league",
        "season",
        F.col("team").alias("team_name"),
        "expected_team_id",
        F.coalesce("opponent_ids_seen", F.lit(0)).cast("bigint").alias("opponent_ids_seen"),
        "min_opp_id",
        "max_opp_id",
    )


def opponents_faced(raw: DataFrame) -> DataFrame:
    """Per team and season: distinct opponent ids, lowest, highest and the sorted id list."""
    return with_opponent(raw).groupBy("season", F.col("team").alias("team_name")).agg(
        F.count_distinct(_opp()).cast("bigint").alias("unique_opponents_faced"),
        F.min(_opp()).alias("lowest_opponent_id"),
        F.max(_opp()).alias("highest_opponent_id"),
        sorted_id_list(_opp()).alias("opponent_ids"),
    )


def run_opponent_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return opponent_coverage(read_raw(spark, tables))


def run_opponents_by_season(spark: SparkSession, tables: str) -> DataFrame:
    return opponents_by_season(read_raw(spark, tables))


def run_matchup_counts(spark: SparkSession, tables: str) -> DataFrame:
    return matchup_counts(read_raw(spark, tables))


def run_venue_balance(spark: SparkSession, tables: str) -> DataFrame:
    return venue_balance(read_raw(spark, tables))


def run_candidate_team_ids(spark: SparkSession, tables: str) -> DataFrame:
    return candidate_team_ids(read_raw(spark, tables))


def run_opponents_faced(spark: SparkSession, tables: str) -> DataFrame:
    return opponents_faced(read_raw(spark, tables))
