"""Column names, types and domain constants shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Positions a row may carry, in code order (GK 1, DEF 2, MID 3, FWD 4).
POSITIONS = ["GK", "DEF", "MID", "FWD"]
POSITION_CODES = {"GK": 1, "DEF": 2, "MID": 3, "FWD": 4}

# Five-game form a player must beat to count as above their position's bar.
POSITION_FORM_THRESHOLDS = {"GK": 3.0, "DEF": 4.0, "MID": 4.0, "FWD": 5.0}

# Appearance bands by minutes played; the 30-59 label keeps its historical spelling
# because downstream consumers match on it.
FULL_GAME = "full_game"
PARTIAL_GAME = "parital_game"
BRIEF_APPEARANCE = "brief_appearance"
NO_APPEARANCE = "no_appearance"

# Points thresholds: a blank is at most 2 points, a big haul 10 or more, a huge haul 15 or more.
BLANK_MAX_POINTS = 2
BIG_HAUL_POINTS = 10
HUGE_HAUL_POINTS = 15

# Season split used to train and evaluate the model.
TRAIN_SEASONS = ["2020-21", "2021-22", "2022-23"]
VALIDATION_SEASONS = ["2023-24"]
TEST_SEASONS = ["2024-25"]

# Raw per-fixture table, as stored.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("element", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("GW", T.LongType()),
        T.StructField("fixture", T.LongType()),
        T.StructField("opponent_team", T.LongType()),
        T.StructField("was_home", T.BooleanType()),
        T.StructField("kickoff_time", T.StringType()),
        T.StructField("minutes", T.LongType()),
        T.StructField("total_points", T.LongType()),
        T.StructField("goals_scored", T.LongType()),
        T.StructField("assists", T.LongType()),
        T.StructField("clean_sheets", T.LongType()),
        T.StructField("goals_conceded", T.LongType()),
        T.StructField("own_goals", T.LongType()),
        T.StructField("penalties_saved", T.LongType()),
        T.StructField("penalties_missed", T.LongType()),
        T.StructField("yellow_cards", T.LongType()),
        T.StructField("red_cards", T.LongType()),
        T.StructField("saves", T.LongType()),
        T.StructField("bonus", T.LongType()),
        T.StructField("bps", T.LongType()),
        T.StructField("influence", T.DoubleType()),
        T.StructField("creativity", T.DoubleType()),
        T.StructField("threat", T.DoubleType()),
        T.StructField("ict_index", T.DoubleType()),
        T.StructField("value", T.LongType()),
        T.StructField("selected", T.LongType()),
        T.StructField("transfers_in", T.LongType()),
        T.StructField("transfers_out", T.LongType()),
        T.StructField("transfers_balance", T.LongType()),
        T.StructField("team_h_score", T.LongType()),
        T.StructField("team_a_score", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Match statistics that staging fills with 0 when NULL.
ZERO_FILLED_STATS = [
    "minutes",
    "total_points",
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
    "influence",
    "creativity",
    "threat",
    "ict_index",
]

# The 22 model inputs, in the order the model sees them.
MODEL_FEATURES = [
    "position_encoded",
    "avg_points_5gw",
    "avg_points_3gw",
    "season_avg_points",
    "consistency_score",
    "blank_rate",
    "big_haul_rate",
    "points_per_90",
    "games_played_to_date",
    "team_form",
    "team_attack",
    "team_defense_weakness",
    "position_percentile",
    "avg_position_points",
    "player_value",
    "ownership_pct",
    "is_home",
    "improving_form",
    "consistent_performer",
    "above_position_threshold",
    "was_benched",
    "played_full_game",
]
MODEL_IDS = ["player_name", "season", "gameweek"]
LABEL = "next_gw_points"

# Features correlated with the label by the profiling report.
CORRELATED_FEATURES = [
    "avg_points_5gw",
    "avg_points_3gw",
    "season_avg_points",
    "consistency_score",
    "team_form",
    "position_percentile",
    "points_per_90",
    "player_value",
    "ownership_pct",
    "improving_form",
    "above_position_threshold",
]

# Features summarised by the distribution report.
PROFILED_FEATURES = [
    "avg_points_5gw",
    "season_avg_points",
    "consistency_score",
    "team_form",
    "position_percentile",
    "points_per_90",
]
