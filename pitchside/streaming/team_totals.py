"""Team totals per gameweek, venue and result, maintained from the raw stream.

A streaming aggregate in update mode: the state store holds one running
total per team key (bounded by teams x gameweeks x venues x results), each
micro-batch emits the keys it changed, and the latest emitted row per key is
the current total.  No watermark is set, so no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.form import TEAM_KEYS, team_gameweek_totals
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import RAW_SCHEMA
from pitchside.streaming.common import read_batches, read_stream, run_until_caught_up, stream_folder, write_batch

TOTALS = ["players_used", "team_total_points", "team_goals", "team_goals_conceded", "team_clean_sheets",
          "avg_player_points"]


def stream_team_totals(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every published file and return the current totals."""
    updates = f"{folder}/updates"
    totals = team_gameweek_totals(appearances(stage_gameweeks(read_stream(spark, source, RAW_SCHEMA, files_per_batch))))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    emitted = read_batches(spark, updates)
    if emitted is None:
        return totals.sparkSession.createDataFrame([], team_gameweek_totals(
            appearances(stage_gameweeks(spark.createDataFrame([], RAW_SCHEMA)))).schema)
    latest = emitted.groupBy(*TEAM_KEYS).agg(F.max_by(F.struct(*TOTALS), F.col("batch_id")).alias("_t"))
    return latest.select(*TEAM_KEYS, "_t.*")


def run_streaming_team_totals(spark: SparkSession, tables: str) -> DataFrame:
    source = f"{tables.rstrip('/')}/player_gameweeks.parquet"
    return stream_team_totals(spark, source, stream_folder(spark, "team_totals", source))
