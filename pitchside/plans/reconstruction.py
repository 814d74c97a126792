"""Storing the raw table and deduplicating seasons rebuilt from gameweek files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.dedup import keep_first
from pitchside.schema import RAW_COLUMNS, RAW_SCHEMA
from pitchside.session import fresh_folder
from pitchside.sources.tables import read_raw, write_raw_table

GAMEWEEK_SOURCE = r"/gw[0-9]+\.csv$"


def from_gameweek_file(source_file: str = "source_file") -> F.Column:
    return F.col(source_file).rlike(GAMEWEEK_SOURCE)


def keep_first_per_player_gameweek(raw: DataFrame) -> DataFrame:
    """Deduplicate seasons that include gameweek-file rows; other seasons pass unchanged.

    Within such a season one row per (name, GW, season) is kept (NULLs equal):
    merged-file rows first, then kickoff time, fixture and element ascending,
    NULLs last.  This drops a second fixture in a double gameweek and
    namesakes, as the source rule does.
    """
    flagged = raw.withColumn("_gw_file", from_gameweek_file())
    # One row per season, so the season list is tiny.
    seasons = flagged.groupBy("season").agg(F.max(F.col("_gw_file").cast("int")).alias("_rebuilt"))
    tagged = flagged.join(F.broadcast(seasons), on="season", how="inner")
    rebuilt = tagged.filter(F.col("_rebuilt") == 1)
    kept = keep_first(
        rebuilt.select(*RAW_COLUMNS, "_gw_file"),
        keys=["name", "GW", "season"],
        order=["_gw_file", "kickoff_time", "fixture", "element"],
    )
    untouched = tagged.filter(F.col("_rebuilt") == 0)
    return untouched.select(*RAW_COLUMNS).unionByName(kept.select(*RAW_COLUMNS))


def run_keep_first_per_player_gameweek(spark: SparkSession, tables: str) -> DataFrame:
    return keep_first_per_player_gameweek(read_raw(spark, tables))


def run_write_raw_table(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the stored raw table and read it back."""
    path = fresh_folder(spark, "raw_table")
    write_raw_table(read_raw(spark, tables).select(*RAW_COLUMNS), path)
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)
