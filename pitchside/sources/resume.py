"""A feed load that can stop and restart, or rerun weekly, without losing or repeating rows.

Work is tracked per league-season folder.  Each folder has a fingerprint
(line count and an order-independent hash of its lines) computed by one
aggregate over the feed.  A manifest beside the stored table records the
fingerprint and column set of every folder already stored.  A run loads only
folders whose latest record differs from the feed.  It records them as open,
replaces exactly their season-league partitions (dynamic partition overwrite,
which commits each partition folder whole), and records what it stored.  A folder
that was left open is simply redone, and a rerun with no new files finds
nothing to do.  When a folder has left the feed, or the column
set has changed, the whole table is loaded anew.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.session import storage_root
from pitchside.sources.feed import (
    kept_columns,
    load_history,
    read_loaded_table,
    with_file_info,
    write_loaded_table,
)
from pitchside.sources.tables import read_feed_lines

FOLDER = ["league", "season"]
# Stands for the fingerprint of a folder while it is being stored.
OPEN = "open"


def folder_fingerprints(lines: DataFrame) -> DataFrame:
    """Per league-season folder: a fingerprint that changes whenever any of its lines does."""
    return with_file_info(lines).groupBy(*FOLDER).agg(
        F.concat_ws(
            ":",
            F.count(F.lit(1)).cast("string"),
            F.bit_xor(F.xxhash64("file_path", "line_no", "line")).cast("string"),
        ).alias("fingerprint")
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def recorded_folders(manifest: DataFrame) -> DataFrame:
    """The latest record of each folder: its fingerprint and columns."""
    latest = F.max_by(F.struct("fingerprint", "columns"), "recorded_at").alias("_latest")
    return manifest.groupBy(*FOLDER).agg(latest).select(*FOLDER, "_latest.*")


def pending_folders(spark: SparkSession, lines: DataFrame, manifest: str, columns: list[str]) -> DataFrame:
    """Folders whose current fingerprint and column set are not those recorded last."""
    current = folder_fingerprints(lines).withColumn("columns", F.lit(",".join(columns)))
    done = _read_manifest(spark, manifest)
    if done is None:
        return current
    return current.join(recorded_folders(done), on=[*FOLDER, "fingerprint", "columns"], how="left_anti")


def must_start_over(spark: SparkSession, lines: DataFrame, manifest: str, columns: list[str]) -> bool:
    """Whether the stored table has folders that left the feed, or other columns."""
    done = _read_manifest(spark, manifest)
    if done is None:
        return False
    current = with_file_info(lines).select(*FOLDER).distinct().withColumn("_here", F.lit(True))
    stale = recorded_folders(done).join(current, on=FOLDER, how="left").filter(
        F.col("_here").isNull() | (F.col("columns") != ",".join(columns))
    )
    return not stale.isEmpty()


def record_folders(spark: SparkSession, manifest: str, rows: list[tuple], mode: str = "append") -> None:
    """Add (league, season, fingerprint, columns) records to the manifest."""
    records = spark.createDataFrame(rows, "league string, season string, fingerprint string, columns string")
    records.withColumn("recorded_at", F.current_timestamp()).write.mode(mode).parquet(manifest)


def replace_folders(rows: DataFrame, out: str, folders: list[tuple[str, str]], full_replace: bool) -> None:
    """Replace the partitions of some (league, season) folders, also of those that have no rows any more."""
    seen = Observation()
    counted = rows.observe(seen, F.collect_set(F.struct("league", "season")).alias("folders"))
    write_loaded_table(counted, out, dynamic=not full_replace)
    left = {(r["league"], r["season"]) for r in seen.get["folders"]}
    empty = rows.sparkSession.createDataFrame([], rows.drop(*FOLDER).schema)
    for league, season in set(folders) - left:
        # Overwriting by partition leaves a partition alone that the new rows don't mention.
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out}/season={season}/league={league}")


def resumable_load(spark: SparkSession, lines: DataFrame, out: str, folders_per_run: int | None = None) -> DataFrame:
    """Bring the stored table at ``out`` up to date with the feed and return it.

    ``folders_per_run`` bounds how many folders one Spark job rewrites, and so
    how much work a stop can lose.
    """
    manifest = f"{out}_manifest"
    columns = kept_columns(lines)
    start_over = must_start_over(spark, lines, manifest, columns)
    todo = (
        folder_fingerprints(lines).withColumn("columns", F.lit(",".join(columns)))
        if start_over
        else pending_folders(spark, lines, manifest, columns)
    )
    # Only folder keys and fingerprints reach the driver: one small row per folder.
    pending = todo.orderBy(*FOLDER).collect()
    size = folders_per_run or max(len(pending), 1)
    chunks = [pending[i:i + size] for i in range(0, len(pending), size)]
    for run, chunk in enumerate(chunks):
        keys = spark.createDataFrame([(r["league"], r["season"]) for r in chunk], "league string, season string")
        chunk_lines = with_file_info(lines).join(broadcast_if_small(keys), on=FOLDER, how="left_semi").select(
            *lines.columns
        )
        full_replace = start_over and run == 0
        record_folders(spark, manifest, [(r["league"], r["season"], OPEN, r["columns"]) for r in chunk])
        replace_folders(load_history(chunk_lines, columns), out, [(r["league"], r["season"]) for r in chunk], full_replace)
        stored = [(r["league"], r["season"], r["fingerprint"], r["columns"]) for r in chunk]
        record_folders(spark, manifest, stored, mode="overwrite" if full_replace else "append")
    return read_loaded_table(spark, out, columns)


def run_resume_load_after_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Resume (or start) the stored load of this feed and return the stored table."""
    feed_key = sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    out = f"{storage_root(spark)}/loaded_gameweeks_resumable/{feed_key}"
    return resumable_load(spark, read_feed_lines(spark, tables), out)
