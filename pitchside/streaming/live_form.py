"""Keep each player's rolling form current as gameweek rows stream in.

Every micro-batch stores its appearances and recomputes the form of just the
histories they belong to, from the stored rows.  Rows that arrive late or out
of gameweek order thus land in their place.  The current form of a history is
the one stored last; it equals the batch form table over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.joins import deal_by
from pitchside.plans.form import PLAYER_KEYS, with_form
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.schema import RAW_SCHEMA
from pitchside.streaming.common import read_batches, read_stream, run_until_caught_up, stream_folder, write_batch

LIVE_COLUMNS = [
    "player_name", "season", "gameweek", "player_id", "fixture_id", "avg_points_5gw", "avg_points_3gw",
    "games_played_to_date", "season_points_to_date", "points_stddev_5gw",
]

# Seasons that a task writes to without sorting; the rows of any more are sorted first.
SEASONS_AT_ONCE = 16


def stream_player_form(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every published file and return the current form of each appearance."""
    histories, updates = f"{folder}/histories", f"{folder}/form"
    batch_column = T.StructField("batch_id", T.LongType())
    rows = appearances(stage_gameweeks(read_stream(spark, source, RAW_SCHEMA, files_per_batch)))
    stored_schema = T.StructType([*rows.schema.fields, batch_column])

    def store(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own.  A task writes to all seasons at once, without sorting its rows by them.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", SEASONS_AT_ONCE)
        write_batch(batch, histories, batch_id, partition_by=["season"])
        stored = read_batches(spark, histories, stored_schema)
        touched = stored.filter(F.col("batch_id") == batch_id).select(*PLAYER_KEYS).distinct()
        # A replayed batch must not see rows of later ones; there are none unless it was stopped.
        known = stored.filter(F.col("batch_id") <= batch_id).drop("batch_id")
        # Dealt out once, for finding the histories and for ordering them; a semi-join would be done before that.
        count = known.count()
        known, touched = [deal_by(part, PLAYER_KEYS, count) for part in (known, touched)]
        recomputed = known.join(touched, PLAYER_KEYS)
        write_batch(with_form(recomputed, dealt=True).select(*LIVE_COLUMNS), updates, batch_id)

    query = (
        rows.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    form_schema = with_form(spark.createDataFrame([], rows.schema)).select(*LIVE_COLUMNS).schema
    emitted = read_batches(spark, updates, T.StructType([*form_schema.fields, batch_column]))
    if emitted is None:
        return spark.createDataFrame([], form_schema)
    emitted = deal_by(emitted, PLAYER_KEYS, emitted.count())
    newest = emitted.groupBy(*PLAYER_KEYS).agg(F.max("batch_id").alias("_newest"))
    # None is newer; an equality would be joined on too and shuffle the rows again.
    return emitted.join(newest, PLAYER_KEYS).filter(F.col("batch_id") >= F.col("_newest")).select(*LIVE_COLUMNS)


def run_live_player_form(spark: SparkSession, tables: str) -> DataFrame:
    source = f"{tables.rstrip('/')}/player_gameweeks.parquet"
    return stream_player_form(spark, source, stream_folder(spark, "player_form", source))
