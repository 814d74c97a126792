"""Shared pieces of the streaming jobs: sources, checkpoints and idempotent batch sinks.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Each micro-batch is written into its own
``batch_id`` partition with dynamic partition overwrite: a batch replayed
after a failure replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchside.session import storage_root


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder of files.

    The source requires its base path to be a folder; a one-character glob on
    the last letter keeps the parent folder as the base and matches the file
    (or the folder and every file below it).
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """The checkpoint and output folder of one job over one source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/streams/{job}/{tag}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch under ``batch_id=<n>``, replacing any earlier attempt of it."""
    parts = [*(partition_by or []), "batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything published so far."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All stored micro-batch output, or None before the first batch."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None
