"""Who the numeric opponent ids are, and how strong a player's next opponent is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.asof import latest_before
from pitchside.plans.corrections import stored_once
from pitchside.plans.features import read_deliveries
from pitchside.plans.form import labelled, team_fixture_form, with_form
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.sources.tables import read_raw

PLACE = ["league", "season"]
# A team of a double round robin meets all others of a league of 20.
OTHER_TEAMS = 19


def team_id_map(raw: DataFrame) -> DataFrame:
    """The team behind each opponent id of a league and season, with checks of that team's schedule.

    The rows of both teams of a match share its fixture, and each carries the
    other's id.  So in every fixture a team votes for the ids on the other
    teams' rows, and the team with most fixtures gets the id.  Repeated rows
    count once.  An id that no team votes for has no name and zeros.
    """
    ids = raw.filter(F.col("opponent_team").isNotNull()).select(*PLACE, F.col("opponent_team").alias("team_id")).distinct()
    seen = raw.filter(F.col("team").isNotNull()).select(*PLACE, "fixture", "team", "opponent_team", "was_home").distinct()
    teams = seen.select(*PLACE, "fixture", F.col("team").alias("team_name")).distinct()
    shown = seen.filter(F.col("opponent_team").isNotNull()).select(*PLACE, "fixture", "team", F.col("opponent_team").alias("team_id")).distinct()
    votes = (
        teams.join(shown, [*PLACE, "fixture"])
        .filter(F.col("team") != F.col("team_name"))
        .groupBy(*PLACE, "team_id", "team_name")
        .agg(F.count_distinct("fixture").alias("supporting_fixtures"))
    )
    first = F.min(F.struct((-F.col("supporting_fixtures")).alias("votes"), "team_name")).alias("_first")
    chosen = votes.groupBy(*PLACE, "team_id").agg(first).select(
        *PLACE, "team_id", "_first.team_name", (-F.col("_first.votes")).alias("supporting_fixtures")
    )
    schedule = seen.groupBy(*PLACE, F.col("team").alias("team_name")).agg(
        F.count_distinct("opponent_team").alias("opponents_faced"),
        F.count_distinct(F.when(F.col("was_home"), F.col("fixture"))).alias("home_fixtures"),
        F.count_distinct(F.when(~F.col("was_home"), F.col("fixture"))).alias("away_fixtures"),
    )
    named = ids.join(chosen, [*PLACE, "team_id"], "left").join(schedule, [*PLACE, "team_name"], "left")
    counted = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("supporting_fixtures", "opponents_faced", "home_fixtures", "away_fixtures")}
    return named.withColumns(counted).select(
        *PLACE, "team_id", "team_name", *counted, (F.col("opponents_faced") == OTHER_TEAMS).alias("faces_all_others")
    )


def opponents_and_form(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The team behind each opponent id, and the rolling form of teams after each fixture.

    Both are small and stored, so that joins know their size and need not shuffle the players' rows.
    """
    names = team_id_map(raw).select(*PLACE, "team_id", F.col("team_name").alias("next_opponent"))
    form = team_fixture_form(stage_gameweeks(raw, "league"), "kickoff_time").select(
        F.col("team_name").alias("next_opponent"), "season", F.col("gameweek").alias("next_gameweek"), "kickoff_time", "fixture_id",
        F.col("team_form_5gw").alias("opponent_form"), F.col("attack_strength_5gw").alias("opponent_attack"),
        F.col("defense_weakness_5gw").alias("opponent_defense_weakness"),
    )
    return stored_once(names, "opponent_names"), stored_once(form, "opponent_form")


def next_opponent_strength(raw: DataFrame, names: DataFrame | None = None, form: DataFrame | None = None) -> DataFrame:
    """For each feature row of a gameweek, the player's next opponent as it stood before that match.

    ``raw`` has one row per player and fixture.  The opponent's form, attack
    and defence are those after its latest fixture in an earlier gameweek.
    ``points_allowed_to_position`` is the mean score, in earlier gameweeks of
    the league and season, of players of the same position against it.
    ``names`` and ``form`` are those of ``opponents_and_form``, if a caller has them.
    """
    if names is None or form is None:
        names, form = opponents_and_form(raw)
    apps = appearances(stage_gameweeks(raw, "league"))
    formed = with_form(apps, label=True, ahead=("gameweek", "home_away", "league", "opponent_team"))
    rows = labelled(formed).withColumnRenamed("next_appearance", "_next").filter(F.col("_next.gameweek") > F.col("gameweek")).select(
        "player_name", "season", "gameweek", "position",
        F.col("_next.gameweek").alias("next_gameweek"), F.col("_next.home_away").alias("next_home_away"),
        F.col("_next.league").alias("league"), F.col("_next.opponent_team").alias("team_id"),
    )
    # Stored, because two lookups and the result read them.
    rows = stored_once(rows.join(names, [*PLACE, "team_id"], "left").drop("team_id"), "next_opponents")
    known = rows.filter(F.col("next_opponent").isNotNull())

    strength = latest_before(
        known, form, by=["next_opponent", "season"], at="next_gameweek", order=["kickoff_time", "fixture_id"],
        values=["opponent_form", "opponent_attack", "opponent_defense_weakness"],
    )
    strength = stored_once(strength, "opponent_strength")

    against = ["league", "season", "next_opponent", "position"]
    allowed = (
        apps.withColumnRenamed("opponent_team", "team_id").join(names, [*PLACE, "team_id"])
        .filter(F.col("next_opponent").isNotNull())
        .groupBy(*against, F.col("gameweek").alias("next_gameweek"))
        .agg(F.sum("total_points").alias("points"), F.count(F.lit(1)).alias("players"))
    )
    so_far = Window.partitionBy(*against).orderBy("next_gameweek").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = (F.sum("points").over(so_far) / F.sum("players").over(so_far)).alias("points_allowed_to_position")
    allowed = latest_before(
        known, allowed.select(*against, "next_gameweek", mean), by=against, at="next_gameweek", order=[], values=["points_allowed_to_position"]
    )
    allowed = stored_once(allowed, "points_allowed")
    return (
        rows.join(strength, ["next_opponent", "season", "next_gameweek"], "left")
        .join(allowed, [*against, "next_gameweek"], "left")
        .select(
            "player_name", "season", "gameweek", "next_gameweek", "next_home_away", "next_opponent",
            "opponent_form", "opponent_attack", "opponent_defense_weakness", "points_allowed_to_position",
        )
    )


def run_team_id_map(spark: SparkSession, tables: str) -> DataFrame:
    return team_id_map(read_raw(spark, tables))


def run_next_opponent_strength(spark: SparkSession, tables: str) -> DataFrame:
    return next_opponent_strength(read_deliveries(spark, tables))
