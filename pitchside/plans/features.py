"""The model feature table.

Two grains are offered:

* ``appearance`` (for training): one row per labelled appearance.  Form and the
  label come from one window pass, the cohort rank from the points histogram
  and team form from the row matching all five team keys, so no join can
  multiply rows.
* ``gameweek``: one row per player, season and gameweek, that of the last
  appearance in the gameweek, with the statistics of a double gameweek added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import (
    above_position_threshold,
    as_flag,
    encode_position,
    value_per_point,
)
from pitchside.operators.dedup import keep_first
from pitchside.operators.joins import broadcast_if_small, deal_by
from pitchside.plans.benchmarks import COHORT, points_benchmarks
from pitchside.plans.form import (
    PLAYER_KEYS,
    TEAM_KEYS,
    labelled,
    team_form_from_totals,
    team_gameweek_totals,
    with_form,
)
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import FULL_GAME
from pitchside.session import fresh_folder
from pitchside.sources.tables import read_raw

# Raw columns that the features are made of, and those that tell deliveries apart.
FEATURE_INPUTS = [
    "element", "name", "position", "team", "league", "season", "GW", "fixture", "opponent_team", "was_home", "kickoff_time",
    "minutes", "total_points", "goals_scored", "assists", "clean_sheets", "goals_conceded", "value", "selected",
    "team_h_score", "team_a_score", "source_file",
]

FEATURE_COLUMNS = [
    "player_name", "season", "gameweek", "position", "team_name", "next_gw_points",
    "current_points", "current_minutes", "current_goals_scored", "current_assists",
    "avg_points_5gw", "avg_points_3gw", "avg_minutes_5gw", "season_avg_points", "season_avg_minutes",
    "consistency_score", "blank_rate", "big_haul_rate", "points_per_90", "games_played_to_date",
    "team_form", "team_attack", "team_defense_weakness", "position_percentile", "avg_position_points",
    "player_value", "ownership_pct", "was_benched", "played_full_game", "is_home", "improving_form",
    "consistent_performer", "value_per_point", "above_position_threshold", "position_encoded",
]


def feature_columns() -> list[F.Column]:
    """Feature expressions over a row carrying form, team form and cohort benchmarks."""
    c = F.col
    return [
        "player_name", "season", "gameweek", "position", "team_name", "next_gw_points",
        c("total_points").alias("current_points"),
        c("minutes").alias("current_minutes"),
        c("goals_scored").alias("current_goals_scored"),
        c("assists").alias("current_assists"),
        "avg_points_5gw", "avg_points_3gw", "avg_minutes_5gw",
        (c("season_points_to_date") / c("games_played_to_date")).alias("season_avg_points"),
        (c("season_minutes_to_date") / c("games_played_to_date")).alias("season_avg_minutes"),
        F.coalesce(c("points_stddev_5gw"), F.lit(0.0)).alias("consistency_score"),
        F.coalesce(c("blank_rate_5gw"), F.lit(0.0)).alias("blank_rate"),
        F.coalesce(c("big_haul_rate_5gw"), F.lit(0.0)).alias("big_haul_rate"),
        F.coalesce(c("points_per_90min"), F.lit(0.0)).alias("points_per_90"),
        "games_played_to_date",
        F.coalesce(c("team_form_5gw"), F.lit(0.0)).alias("team_form"),
        F.coalesce(c("attack_strength_5gw"), F.lit(0.0)).alias("team_attack"),
        F.coalesce(c("defense_weakness_5gw"), F.lit(0.0)).alias("team_defense_weakness"),
        F.coalesce(c("points_percentile_in_position"), F.lit(0.5)).alias("position_percentile"),
        F.coalesce(c("avg_position_points"), F.lit(2.0)).alias("avg_position_points"),
        F.coalesce(c("player_value").cast("double"), F.lit(5.0)).alias("player_value"),
        F.coalesce(c("ownership_percent").cast("double"), F.lit(0.5)).alias("ownership_pct"),
        as_flag(c("minutes") == 0).alias("was_benched"),
        as_flag(c("appearance_type") == FULL_GAME).alias("played_full_game"),
        as_flag(c("home_away") == "home").alias("is_home"),
        as_flag(c("avg_points_3gw") > c("avg_points_5gw")).alias("improving_form"),
        as_flag(F.round(c("points_stddev_5gw"), 9) < 2.0).alias("consistent_performer"),
        # Uses the unfilled price: a missing price with positive form stays NULL.
        value_per_point(c("player_value"), c("avg_points_5gw")).alias("value_per_point"),
        above_position_threshold("position", "avg_points_5gw").alias("above_position_threshold"),
        encode_position("position").alias("position_encoded"),
    ]


def with_features(apps: DataFrame, rows: DataFrame, *extra: str) -> DataFrame:
    """Feature rows of the labelled appearances ``rows``, set against all appearances."""
    team = team_form_from_totals(team_gameweek_totals(apps)).select(
        *TEAM_KEYS, "team_form_5gw", "attack_strength_5gw", "defense_weakness_5gw"
    )
    ranks = points_benchmarks(apps).select(
        *COHORT, "total_points", "points_percentile_in_position", "avg_position_points"
    )
    small = broadcast_if_small(team)
    if small is team:
        rows = deal_by(rows, TEAM_KEYS, apps.count())
    # Seasons, gameweeks, positions and points bound the ranks; they come last, so that no shuffle carries them.
    joined = rows.join(small, on=TEAM_KEYS, how="left").join(F.broadcast(ranks), on=[*COHORT, "total_points"], how="left")
    return joined.select(*feature_columns(), "player_id", "fixture_id", *extra)


def feature_table_by_appearance(staged: DataFrame) -> DataFrame:
    """One feature row per labelled appearance, with its player and fixture ids."""
    apps = appearances(staged)
    return with_features(apps, labelled(with_form(apps, label=True)))


def one_delivery_each(raw: DataFrame) -> DataFrame:
    """Raw rows without repeated deliveries: one per player and fixture, from a merged file if there is one.

    Whole rows are compared, so a caller selects the columns that it needs first.
    """
    from_merged = F.col("source_file").endswith("merged_gw.csv")
    # A row is delivered a few times at most, so large tables gain nothing from sorting them before the shuffle too.
    return keep_first(deal_by(raw, ["element", "fixture"], raw.count()), keys=["element", "fixture"], order=[~from_merged, "source_file"])


def read_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """The raw columns that features need, without repeated deliveries.

    Stored, because features read them several times and telling deliveries apart shuffles every row.
    """
    folder = fresh_folder(spark, "deliveries")
    one_delivery_each(read_raw(spark, tables).select(*FEATURE_INPUTS)).write.parquet(folder)
    return spark.read.parquet(folder)


def feature_table_by_gameweek(staged: DataFrame) -> DataFrame:
    """One feature row per player, season and gameweek, taken from the last appearance in the gameweek.

    The label is therefore from a later gameweek.  The current points, minutes,
    goals and assists are sums over all of the gameweek's appearances.
    """
    apps = appearances(staged)
    in_gameweek = Window.partitionBy(*PLAYER_KEYS, "gameweek")
    sums = {f"_{c}": F.sum(c).over(in_gameweek) for c in ("total_points", "minutes", "goals_scored", "assists")}
    formed = with_form(apps, label=True, ahead=("gameweek",)).withColumns(sums)
    last = labelled(formed).filter(F.col("next_appearance.gameweek") > F.col("gameweek"))
    return with_features(apps, last, *sums).withColumns(
        {
            "current_points": F.col("_total_points"),
            "current_minutes": F.col("_minutes"),
            "current_goals_scored": F.col("_goals_scored"),
            "current_assists": F.col("_assists"),
        }
    ).drop(*sums)


def feature_table(staged: DataFrame, grain: str = "appearance") -> DataFrame:
    """The model feature table at the chosen grain ('appearance' or 'gameweek')."""
    if grain == "appearance":
        return feature_table_by_appearance(staged).select(*FEATURE_COLUMNS)
    if grain == "gameweek":
        return feature_table_by_gameweek(staged).select(*FEATURE_COLUMNS)
    raise ValueError(f"unknown grain {grain!r}")


def run_feature_table_by_appearance(spark: SparkSession, tables: str) -> DataFrame:
    return feature_table_by_appearance(stage_gameweeks(read_raw(spark, tables)))


def run_feature_table_by_gameweek(spark: SparkSession, tables: str) -> DataFrame:
    return feature_table_by_gameweek(stage_gameweeks(read_deliveries(spark, tables)))


def run_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """The feature columns alone, one row per player, season and gameweek."""
    return run_feature_table_by_gameweek(spark, tables).select(*FEATURE_COLUMNS)
