"""The feed as a folder of CSV files, ``<league>/<season>/gws/*.csv``: writing it out and loading it.

Files are read in splits, so several tasks share a large one.  Lines are
stored with their split and their place in it; from the number of lines in
each split follows every line's number in its file, and with it the header.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.session import fresh_folder
from pitchside.sources.feed import run_load, with_file_info
from pitchside.sources.tables import read_feed_lines


def write_csv_folder(lines: DataFrame, root: str) -> None:
    """Write each ``file_path`` as a UTF-8 file below ``root``, its lines in order.

    ``root`` may be a path or the URI of any store that Arrow can write to.  A
    file appears under its name only once it is whole, so a task can be repeated.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(root)
        name, part, out = None, None, None

        def close():
            if out is not None:
                out.close()
                store.move(part, f"{base}/{name}")

        for batch in batches:
            for path, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != name:
                    close()
                    name, part = path, f"{base}/{path}.{uuid4().hex}"
                    store.create_dir(part.rsplit("/", 1)[0])
                    out = store.open_output_stream(part)
                out.write(f"{line}\n".encode())
        close()
        yield from ()

    in_order = lines.repartition("file_path").sortWithinPartitions("file_path", "line_no").select("file_path", "line")
    in_order.mapInArrow(write, "file_path string").write.format("noop").mode("overwrite").save()


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """The season and gameweek files below ``root`` as a table of numbered lines; other files are ignored.

    Fields that span lines are not supported, as in the line table itself.
    """
    text = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/*/*/gws/*.csv")
    # Spark gives the path as a URI, where a plus sign stands for itself.
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.array_join(F.slice(F.split(uri, "/"), -4, 4), "/")
    placed = text.select(
        path.alias("file_path"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    folder = fresh_folder(spark, "csv_lines")
    with_file_info(placed).filter(F.col("kind") != "other").select(*placed.columns).write.parquet(folder)
    stored = spark.read.parquet(folder)
    splits = stored.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return stored.join(broadcast_if_small(splits), ["file_path", "split"]).select(
        "file_path", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )


def load_csv_folder(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load a folder of feed CSV files, replace the stored table at ``out`` in full and return it."""
    stored, _ = run_load(spark, read_csv_folder(spark, root), out)
    return stored


def run_load_csv_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feed out as a folder of CSV files and load that folder."""
    root = fresh_folder(spark, "csv_feed")
    write_csv_folder(read_feed_lines(spark, tables), root)
    return load_csv_folder(spark, root, fresh_folder(spark, "loaded_gameweeks"))
