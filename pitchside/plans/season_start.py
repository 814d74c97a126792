"""Forecasts for the start of a season, when there is no form yet."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.features import one_delivery_each
from pitchside.plans.model import PREDICTION, season_split
from pitchside.plans.players import PLAYER, player_directory
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import POSITIONS
from pitchside.session import fresh_folder
from pitchside.sources.tables import read_raw

FIRST_GAMES = 5
# Games after which a player's own mean counts as much as that of all players.
FAMILIAR_GAMES = 5
IDENTITY = ["league", "season", "element", "player_name"]


def season_starts(raw: DataFrame) -> DataFrame:
    """Each player with an appearance in a season: the last season before it and the mean of the first games.

    Players are followed by name within a league.  The last season is the latest
    earlier one that has the name; it is unknown where either season has the
    name more than once.
    """
    directory = player_directory(raw).filter(F.col("player_name").isNotNull()).withColumn("_same", F.lower("player_name"))
    named = directory.groupBy("league", "_same", "season").agg(F.count(F.lit(1)).alias("ids"), F.min("element").alias("element"))
    # One row per season is left of a name here.
    before = F.lag(F.struct("season", "ids", "element")).over(Window.partitionBy("league", "_same").orderBy("season"))
    previous = named.select("league", "_same", "season", before.alias("_before"))
    unique = (F.col("namesakes") == 0) & (F.col("_before.ids") == 1)
    players = directory.join(previous, ["league", "_same", "season"]).select(
        *IDENTITY, F.when(unique, F.col("_before.season")).alias("last_season"), F.when(unique, F.col("_before.element")).alias("_last_element")
    )

    apps = appearances(stage_gameweeks(one_delivery_each(raw), "league")).withColumnRenamed("player_id", "element")
    in_order = Window.partitionBy(*PLAYER).orderBy(*[F.col(c).asc_nulls_last() for c in ("gameweek", "kickoff_time", "fixture_id")])
    totals = apps.withColumn("_game", F.row_number().over(in_order)).groupBy(*PLAYER).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("total_points").alias("points"),
        F.avg(F.when(F.col("_game") <= FIRST_GAMES, F.col("total_points"))).alias("actual_points"),
    )
    last = totals.select(
        "league", F.col("season").alias("last_season"), F.col("element").alias("_last_element"),
        F.col("games").alias("last_games"), F.col("points").alias("last_avg_points"),
    )
    positions = raw.groupBy(*PLAYER).agg(F.mode("position", deterministic=True).alias("position"))
    return (
        players.join(totals.select(*PLAYER, "actual_points"), PLAYER)
        .join(last, ["league", "last_season", "_last_element"], "left")
        .join(positions, PLAYER, "left")
        .select(*IDENTITY, "last_season", F.coalesce("last_games", F.lit(0).cast("long")).alias("last_games"), "last_avg_points", "actual_points", "position")
    )


def start_inputs(starts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with the model's inputs, and their names; none comes from the matches of the row's own season."""
    trust = F.col("last_games") / (F.col("last_games") + FAMILIAR_GAMES)
    inputs = {
        "_trust": trust,
        "_trusted_points": F.coalesce(trust * F.col("last_avg_points"), F.lit(0.0)),
        **{f"_{p}": F.coalesce((F.col("position") == p).cast("double"), F.lit(0.0)) for p in POSITIONS},
    }
    return starts.withColumns(inputs), list(inputs)


def fit_season_start(starts: DataFrame) -> PipelineModel:
    """A linear regression of the mean of the first games, learned from the training seasons, which must have rows."""
    rows, inputs = start_inputs(starts)
    regression = LinearRegression(labelCol="actual_points", predictionCol=PREDICTION, regParam=0.01)
    stages = [VectorAssembler(inputCols=inputs, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(season_split(rows).filter("split = 'train'"))


def season_start_forecasts(raw: DataFrame) -> DataFrame:
    """The forecast and the actual mean points of each player's first games of a season."""
    folder = fresh_folder(raw.sparkSession, "season_starts")
    season_starts(raw).write.parquet(folder)
    starts = raw.sparkSession.read.parquet(folder)
    return fit_season_start(starts).transform(start_inputs(starts)[0]).select(
        *IDENTITY, "last_season", "last_games", "last_avg_points", "actual_points", PREDICTION
    )


def run_season_start_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return season_start_forecasts(read_raw(spark, tables))
