"""Reading and storing the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan ``<tables>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, tables: str) -> DataFrame:
    """The raw per-fixture player table."""
    return read_table(spark, tables, "player_gameweeks")


def read_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed of point corrections."""
    return read_table(spark, tables, "point_revisions")


def read_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw CSV feed, one row per line."""
    return read_table(spark, tables, "feed_lines")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots before CPU-heavy work.

    A large input already arrives in many partitions and is left alone; only a
    thin scan (say, one big row group) pays for the round-robin shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def write_raw_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the stored raw table in full.

    One folder per season; within it rows are range-clustered and sorted by
    gameweek, team and name, so Parquet row-group statistics prune scans that
    look up a season-gameweek, a team or a player.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, "season", "GW", "team")
        .sortWithinPartitions("season", "GW", "team", "name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("season")
        .parquet(path)
    )


def write_by_season(df: DataFrame, path: str) -> None:
    """Replace the stored raw table in full, one folder per season, without moving rows between tasks.

    Each task sorts its own rows.  Enough for a table that is corrected or read whole.
    """
    (
        df.sortWithinPartitions("season", "GW", "team", "name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("season")
        .parquet(path)
    )
