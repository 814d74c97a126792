"""Rolling player form, the next-appearance label and team form.

Every player column comes from one window specification (player name and
season, ordered by gameweek plus tie-breakers), so Spark plans a single
exchange, sort and window operator for all of them, including the label.
Frames count rows, so "5gw" means the last five appearances.

Players of one name share a history, and common names grow with the data.  A
long history is therefore cut into slices of whole gameweeks.  Each slice is
sorted by itself, after the last rows before it; totals of earlier slices and
the first row of the next are looked up in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import per_90
from pitchside.operators.dedup import asc_nulls_last_keys
from pitchside.operators.joins import broadcast_if_small, deal_by
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import BIG_HAUL_POINTS, BLANK_MAX_POINTS
from pitchside.sources.tables import read_raw

PLAYER_KEYS = ["player_name", "season"]
# Gameweek orders a history; the rest only breaks ties inside a double gameweek.
# The trailing columns make the order total over every column a feature row
# carries, so repeated deliveries that differ only in, say, the venue are
# labelled the same way on every run.
PLAYER_ORDER = [
    "gameweek",
    "kickoff_time",
    "fixture_id",
    "player_id",
    "total_points",
    "minutes",
    "goals_scored",
    "assists",
    "home_away",
    "match_result",
    "team_name",
    "position",
    "player_value",
    "ownership_percent",
]
# Rows of a history that are sorted together, but for those of a single gameweek.
HISTORY_ROWS = 50_000
# Rows before an appearance that its rolling form looks back on.
LOOK_BACK = 4
TEAM_KEYS = ["team_name", "season", "gameweek", "home_away", "match_result"]


def player_window() -> Window:
    return Window.partitionBy(*PLAYER_KEYS).orderBy(*[F.col(c).asc_nulls_last() for c in PLAYER_ORDER])


def last_rows(w: Window, n: int) -> Window:
    """The current row and up to ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def form_columns(w: Window) -> list:
    """Rolling form expressions over a player's ordered appearances."""
    w5, w3 = last_rows(w, 5), last_rows(w, 3)
    to_date = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = F.col("total_points")
    return [
        F.avg(points).over(w5).alias("avg_points_5gw"),
        F.avg("minutes").over(w5).alias("avg_minutes_5gw"),
        F.avg("goals_scored").over(w5).alias("avg_goals_5gw"),
        F.avg("assists").over(w5).alias("avg_assists_5gw"),
        F.avg(points).over(w3).alias("avg_points_3gw"),
        F.sum(points).over(to_date).alias("season_points_to_date"),
        F.sum("minutes").over(to_date).alias("season_minutes_to_date"),
        F.count(F.lit(1)).over(to_date).alias("games_played_to_date"),
        F.stddev_samp(points).over(w5).alias("points_stddev_5gw"),
        F.avg((points <= BLANK_MAX_POINTS).cast("int")).over(w5).alias("blank_rate_5gw"),
        F.avg((points >= BIG_HAUL_POINTS).cast("int")).over(w5).alias("big_haul_rate_5gw"),
        per_90(points, "minutes").alias("points_per_90min"),
    ]


def history_slices(apps: DataFrame) -> DataFrame | None:
    """The slice, from 0, of each gameweek of histories longer than ``HISTORY_ROWS``; None if there are none."""
    long = apps.groupBy(*PLAYER_KEYS).agg(F.count(F.lit(1)).alias("_all")).filter(F.col("_all") > HISTORY_ROWS).select(*PLAYER_KEYS)
    if long.isEmpty():
        return None
    counts = apps.join(broadcast_if_small(long), PLAYER_KEYS, "left_semi").groupBy(*PLAYER_KEYS, "gameweek").agg(F.count(F.lit(1)).alias("_rows"))
    history = Window.partitionBy(*PLAYER_KEYS)
    before = F.sum("_rows").over(history.orderBy("gameweek")) - F.col("_rows")
    parts = counts.select("*", F.floor(before / HISTORY_ROWS).alias("_part"))
    return parts.select(*PLAYER_KEYS, "gameweek", (F.dense_rank().over(history.orderBy("_part")) - 1).alias("_slice"))


def _form_in_slices(apps: DataFrame, slices: DataFrame, following: Column, count: int) -> DataFrame:
    """Rolling form and the next appearance, computed slice by slice."""
    in_slice = [*PLAYER_KEYS, "_slice"]
    slices = broadcast_if_small(slices)
    long = apps.join(slices, [*PLAYER_KEYS, "gameweek"])
    backwards = Window.partitionBy(*in_slice).orderBy(*[F.col(c).desc_nulls_first() for c in PLAYER_ORDER])
    last = long.withColumn("_from_end", F.row_number().over(backwards)).filter(F.col("_from_end") <= LOOK_BACK)
    # Every slice has a row, so the last rows before one are in the few slices before it.
    later = last.withColumn("_source", F.col("_slice")).withColumn(
        "_slice", F.explode(F.sequence(F.col("_source") + 1, F.col("_source") + LOOK_BACK))
    )
    nearest = Window.partitionBy(*in_slice).orderBy(F.desc("_source"), "_from_end")
    carried = later.withColumn("_near", F.row_number().over(nearest)).filter(F.col("_near") <= LOOK_BACK)

    totals = {"season_points_to_date": F.sum("total_points"), "season_minutes_to_date": F.sum("minutes"), "games_played_to_date": F.count(F.lit(1))}
    sums = lambda rows, tag, *more: rows.groupBy(*in_slice).agg(*[total.alias(f"{tag}{name}") for name, total in totals.items()], *more)
    first = F.min_by(following, F.struct(*asc_nulls_last_keys(PLAYER_ORDER))).alias("_first")
    in_order = Window.partitionBy(*PLAYER_KEYS).orderBy("_slice")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # The windows count the carried rows, so these are taken from the totals before the slice.
    missing = lambda name: F.coalesce(F.sum(f"_own_{name}").over(earlier), F.lit(0)) - F.coalesce(f"_carried_{name}", F.lit(0))
    notes = sums(long, "_own_", first).join(sums(carried, "_carried_"), in_slice, "left").select(
        *in_slice, F.lead("_first").over(in_order).alias("_follows"), *[missing(name).alias(f"_missing_{name}") for name in totals]
    )

    rows = apps.join(slices, [*PLAYER_KEYS, "gameweek"], "left").withColumn("_slice", F.coalesce("_slice", F.lit(0)))
    together = rows.withColumn("_carried", F.lit(False)).unionByName(carried.select(*rows.columns, F.lit(True).alias("_carried")))
    w = Window.partitionBy(*in_slice).orderBy(*[F.col(c).asc_nulls_last() for c in PLAYER_ORDER])
    formed = deal_by(together, in_slice, count).select("*", *form_columns(w), F.lead(following).over(w).alias("_next")).filter(~F.col("_carried"))
    noted = formed.join(broadcast_if_small(notes), in_slice, "left")
    whole = {name: F.col(name) + F.coalesce(f"_missing_{name}", F.lit(0)) for name in totals}
    form = [c for c in formed.columns if c not in together.columns and c != "_next"]
    return noted.withColumns(whole).select(*apps.columns, *form, F.coalesce("_next", "_follows").alias("next_appearance"))


def with_form(apps: DataFrame, label: bool = False, ahead: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """Appearances with their rolling form, and the next appearance's points as the label.

    ``ahead`` names columns of the next appearance to add, as the struct ``next_appearance``.
    ``dealt`` tells that each history is in one partition already.
    """
    following = F.struct("total_points", *ahead)
    lengths = apps.groupBy(*PLAYER_KEYS).agg(F.count(F.lit(1)).alias("_all"))
    count, longest = lengths.agg(F.coalesce(F.sum("_all"), F.lit(0)), F.coalesce(F.max("_all"), F.lit(0))).first()
    slices = history_slices(apps) if longest > HISTORY_ROWS else None
    if slices is None:
        w = player_window()
        rows = apps if dealt else deal_by(apps, PLAYER_KEYS, count)
        formed = rows.select("*", *form_columns(w), *([F.lead(following).over(w).alias("next_appearance")] if label or ahead else []))
    else:
        formed = _form_in_slices(apps, slices, following, count)
    if label:
        formed = formed.withColumn("next_gw_points", F.col("next_appearance.total_points"))
    return formed if ahead else formed.drop("next_appearance")


PLAYER_FORM_COLUMNS = [
    "player_name", "season", "gameweek", "player_id", "fixture_id", "position", "team_name",
    "total_points", "minutes", "avg_points_5gw", "avg_minutes_5gw", "avg_goals_5gw", "avg_assists_5gw",
    "avg_points_3gw", "season_points_to_date", "season_minutes_to_date", "games_played_to_date",
    "points_stddev_5gw", "blank_rate_5gw", "big_haul_rate_5gw", "points_per_90min",
]


def player_form(staged: DataFrame) -> DataFrame:
    """Rolling form of each appearance within its player's season."""
    return with_form(appearances(staged)).select(*PLAYER_FORM_COLUMNS)


def labelled(form: DataFrame, min_games: int = 3, last_gameweek: int = 37) -> DataFrame:
    """Rows with a label, enough history and a gameweek that can be predicted.

    Applied after the windows, so a final-gameweek appearance still labels the one before.
    """
    return form.filter(
        (F.col("games_played_to_date") >= min_games)
        & F.col("next_gw_points").isNotNull()
        & (F.col("gameweek") <= last_gameweek)
    )


def next_appearance_label(staged: DataFrame) -> DataFrame:
    """Each appearance with the points of the player's next appearance in the season."""
    return labelled(with_form(appearances(staged), label=True)).select(
        "player_name", "season", "gameweek", "player_id", "fixture_id",
        "avg_points_5gw", "games_played_to_date", "next_gw_points",
    )


def team_gameweek_totals(apps: DataFrame) -> DataFrame:
    """Totals per team, season, gameweek, venue and result over appearances."""
    return apps.groupBy(*TEAM_KEYS).agg(
        F.count(F.lit(1)).alias("players_used"),
        F.sum("total_points").alias("team_total_points"),
        F.sum("goals_scored").alias("team_goals"),
        F.sum("goals_conceded").alias("team_goals_conceded"),
        F.sum("clean_sheets").alias("team_clean_sheets"),
        F.avg("total_points").alias("avg_player_points"),
    )


def team_form_from_totals(totals: DataFrame) -> DataFrame:
    """Rolling 5-row team form and 10-row home and away form over gameweek totals."""
    w = Window.partitionBy("team_name", "season").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("gameweek", "home_away", "match_result")]
    )
    w5, w10 = last_rows(w, 5), last_rows(w, 10)
    pts = F.col("team_total_points")
    return totals.select(
        *TEAM_KEYS,
        "players_used", "team_total_points", "team_goals", "team_goals_conceded", "team_clean_sheets",
        "avg_player_points",
        F.avg(pts).over(w5).alias("team_form_5gw"),
        F.avg("team_goals").over(w5).alias("attack_strength_5gw"),
        F.avg("team_goals_conceded").over(w5).alias("defense_weakness_5gw"),
        F.avg(F.when(F.col("home_away") == "home", pts)).over(w10).alias("home_form_10gw"),
        F.avg(F.when(F.col("home_away") == "away", pts)).over(w10).alias("away_form_10gw"),
    )


def team_form(staged: DataFrame) -> DataFrame:
    """Team totals per gameweek, venue and result with rolling form."""
    return team_form_from_totals(team_gameweek_totals(appearances(staged)))


def team_fixture_form(staged: DataFrame, *extra: str) -> DataFrame:
    """Team totals per fixture with rolling form over fixtures; ``extra`` may add ``kickoff_time``.

    Rows of one fixture may disagree on gameweek, venue or result; the value
    that most of them have counts, and an unknown venue only if there is no other.
    """
    keys = ["team_name", "season", "fixture_id"]
    sums = {
        "team_total_points": "total_points", "team_goals": "goals_scored",
        "team_goals_conceded": "goals_conceded", "team_clean_sheets": "clean_sheets",
    }
    alike = appearances(staged).groupBy(*keys, "gameweek", "home_away", "match_result").agg(
        F.count(F.lit(1)).alias("players_used"),
        F.min("kickoff_time").alias("kickoff_time"),
        *[F.sum(c).alias(name) for name, c in sums.items()],
    )
    votes = lambda *same: F.sum("players_used").over(Window.partitionBy(*keys, *same))
    voted = alike.withColumns({"_gameweek_votes": votes("gameweek"), "_venue_votes": votes("home_away", "match_result")})
    venue = F.min_by(
        F.struct("home_away", "match_result"),
        F.struct(F.col("home_away") == "unknown", -F.col("_venue_votes"), "home_away", "match_result"),
    )
    fixtures = voted.groupBy(*keys).agg(
        F.min_by("gameweek", F.struct(-F.col("_gameweek_votes"), "gameweek")).alias("gameweek"),
        venue.alias("_venue"),
        *[F.sum(c).alias(c) for c in ("players_used", *sums)],
        F.min("kickoff_time").alias("kickoff_time"),
    )
    w = Window.partitionBy("team_name", "season").orderBy("gameweek", F.col("kickoff_time").asc_nulls_last(), "fixture_id")
    w5, w10 = last_rows(w, 5), last_rows(w, 10)
    points = F.col("team_total_points")
    at = lambda where: F.avg(F.when(F.col("home_away") == where, points)).over(w10)
    return fixtures.select(*keys, "gameweek", "_venue.*", "players_used", *sums, "kickoff_time").select(
        *keys, "gameweek", "home_away", "match_result", "players_used", *sums,
        (points / F.col("players_used")).alias("avg_player_points"),
        F.avg(points).over(w5).alias("team_form_5gw"),
        F.avg("team_goals").over(w5).alias("attack_strength_5gw"),
        F.avg("team_goals_conceded").over(w5).alias("defense_weakness_5gw"),
        at("home").alias("home_form_10gw"),
        at("away").alias("away_form_10gw"),
        *extra,
    )


def run_team_fixture_form(spark: SparkSession, tables: str) -> DataFrame:
    return team_fixture_form(stage_gameweeks(read_raw(spark, tables)))


def run_player_form(spark: SparkSession, tables: str) -> DataFrame:
    return player_form(stage_gameweeks(read_raw(spark, tables)))


def run_next_appearance_label(spark: SparkSession, tables: str) -> DataFrame:
    return next_appearance_label(stage_gameweeks(read_raw(spark, tables)))


def run_team_form(spark: SparkSession, tables: str) -> DataFrame:
    return team_form(stage_gameweeks(read_raw(spark, tables)))
