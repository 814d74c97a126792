"""Helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.operators.joins import broadcast_if_small
from pitchside.session import fresh_folder

# Texts scored together: enough to vectorise over, few enough to stay small in memory.
TEXTS_AT_ONCE = 500

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
# Bytes of non-ASCII characters stay, so the table works on UTF-8 as it is.
WORD_TABLE = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
    for b in range(256)
)


def ascii_lower_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_TABLE).split()


def map_texts(
    docs: DataFrame,
    columns: str,
    make: Callable[[], Callable[[list[bytes | None]], list[list]]],
    keep: tuple[str, ...] = ("doc_id",),
    given: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: the ``keep`` columns and what a function computes from the texts.

    ``make`` runs once in each task and returns the function, so that compiled
    patterns, models and caches are made once.  The function takes some texts
    as UTF-8 bytes (None for a null text), their values of the ``given``
    columns, and returns one list per column.
    """
    kept = docs.select(*keep)
    added = StructType.fromDDL(columns)
    schema = StructType([*kept.schema.fields, *added.fields])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added).types
        score = make()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                made = score(*(column.to_pylist() for column in part.columns[len(keep):]))
                arrays = [pa.array(v, t) for v, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *arrays], names=names)

    texts = docs.select(*keep, F.col("text").cast("binary").alias("_text"), *[F.col(c).alias(f"_{c}") for c in given])
    return texts.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of every training set: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_ids(rows: DataFrame, group: str, per_group: int) -> DataFrame:
    """(doc_id, group): at most ``per_group`` ids of each group, always the same ones.

    Ids are taken in the order of a hash.  Rows far above the expected cut-off
    are dropped before ranking, so that no task ranks a whole group.
    """
    ids = rows.select("doc_id", group).dropna().distinct()
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sizes = ids.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    near = ids.join(broadcast_if_small(sizes), group).withColumn("_spot", spot).filter(F.col("_spot") * F.col("_size") <= 2 * per_group + 20)
    order = Window.partitionBy(group).orderBy("_spot", "doc_id")
    return near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_group).select("doc_id", group)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that lost executors cost no recomputation."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
