"""Players outside the form tables: one clean name for each id, and how available each player is."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.features import one_delivery_each
from pitchside.plans.form import last_rows
from pitchside.sources.tables import read_raw

PLAYER = ["league", "season", "element"]


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def clean_name(name: str) -> Column:
    """A name with composed accents, no spaces around it and single ones within."""
    compose = F.pandas_udf(_composed, "string")
    return F.trim(F.regexp_replace(compose(F.col(name)), " +", " "))


def player_directory(raw: DataFrame) -> DataFrame:
    """The clean name of each player id of a league and season.

    The name of most fixtures wins, then the smallest.  ``namesakes`` counts
    other ids of the league and season with that name and ``seasons_seen`` the
    league's seasons that have it, both whatever its case; they are 0 for an
    id without a name.
    """
    named = raw.filter(F.col("name").isNotNull())
    spelled = named.select(*PLAYER, "fixture", "name").distinct().withColumn("clean", clean_name("name"))
    votes = spelled.groupBy(*PLAYER, "clean").agg(F.count_distinct("fixture").alias("fixtures"))
    chosen = votes.groupBy(*PLAYER).agg(F.min(F.struct((-F.col("fixtures")).alias("votes"), "clean"))["clean"].alias("player_name"))
    variants = named.groupBy(*PLAYER).agg(F.count_distinct("name").alias("name_variants"))
    players = raw.select(*PLAYER).distinct().join(chosen, PLAYER, "left").join(variants, PLAYER, "left").withColumn("_same", F.lower("player_name"))

    sharing = players.filter(F.col("_same").isNotNull()).groupBy("league", "season", "_same").agg(F.count(F.lit(1)).alias("ids"))
    # One row per season is left of a name here.
    seasons = F.count(F.lit(1)).over(Window.partitionBy("league", "_same")).alias("seasons_seen")
    sharing = sharing.select("league", "season", "_same", (F.col("ids") - 1).alias("namesakes"), seasons)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return players.join(sharing, ["league", "season", "_same"], "left").select(
        *PLAYER, "player_name", zero("name_variants"), zero("namesakes"), zero("seasons_seen")
    )


def availability_trends(raw: DataFrame) -> DataFrame:
    """Price, ownership, rest and rotation of each player at each fixture, unused ones included.

    ``raw`` has one row per player and fixture.  Changes are measured against
    the last known value; a price of 0 is a missing one.  ``rest_days`` counts
    from the kickoff of the last match the player took part in.
    """
    history = Window.partitionBy("element", "season").orderBy("kickoff_time", "fixture")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    to_date = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = F.coalesce("minutes", F.lit(0))
    price = F.when(F.col("value") != 0, F.col("value"))
    kickoff = F.col("kickoff_time").try_cast("timestamp").cast("double")
    earlier = lambda value: F.last(value, ignorenulls=True).over(before)
    row = raw.withColumn("_row", F.row_number().over(history))
    last_played = F.coalesce(F.max(F.when(minutes > 0, F.col("_row"))).over(to_date), F.lit(0))
    return row.select(
        "element", "fixture", "season",
        (price - earlier(price)).alias("price_change"),
        (F.col("selected") - earlier(F.col("selected"))).alias("ownership_change"),
        ((kickoff - earlier(F.when(minutes > 0, kickoff))) / 86400).alias("rest_days"),
        F.avg((minutes >= 60).cast("int")).over(last_rows(history, 5)).alias("full_game_rate_5"),
        (F.col("_row") - last_played).cast("long").alias("games_missed"),
    )


def run_player_directory(spark: SparkSession, tables: str) -> DataFrame:
    return player_directory(read_raw(spark, tables))


def run_availability_trends(spark: SparkSession, tables: str) -> DataFrame:
    return availability_trends(one_delivery_each(read_raw(spark, tables)))
