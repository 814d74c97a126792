"""Stream published gameweek files into the stored raw table, dropping repeated deliveries.

A delivery is one (element, fixture, source_file).  Its copies are dropped within
each micro-batch, and rows that an earlier batch stored are left out.
No stream state grows with the data, and rows loaded long after kickoff are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schema import RAW_COLUMNS, RAW_SCHEMA
from pitchside.streaming.common import read_batches, read_stream, run_until_caught_up, stream_folder, write_batch

DELIVERY = ["element", "fixture", "source_file"]


def ingest_gameweeks(
    spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every file published under ``source`` and return the stored table."""
    table = f"{folder}/table"
    stored_schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(DELIVERY)
        earlier = read_batches(spark, table, stored_schema)
        if earlier is not None:
            # A replayed batch replaces its own output, which therefore doesn't count as earlier.
            known = earlier.filter(F.col("batch_id") != batch_id).select(*DELIVERY, "season")
            new = new.join(known, [new[c].eqNullSafe(known[c]) for c in known.columns], "left_anti")
        write_batch(new, table, batch_id, partition_by=["season"])

    query = (
        read_stream(spark, source, RAW_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    stored = read_batches(spark, table, stored_schema)
    if stored is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return stored.select(*RAW_COLUMNS)


def run_streaming_gameweek_ingest(spark: SparkSession, tables: str) -> DataFrame:
    source = f"{tables.rstrip('/')}/player_gameweeks.parquet"
    return ingest_gameweeks(spark, source, stream_folder(spark, "gameweek_ingest", source))
