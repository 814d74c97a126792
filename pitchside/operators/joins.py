"""Joins and groups whose tasks stay small: a side is broadcast, or rows are dealt out, only after a count."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rough bytes per value of a row, used to turn a row count into a size.
BYTES_PER_VALUE = 16
DEFAULT_THRESHOLD = 10 * 1024 * 1024
# Rows that one task sorts: some 300 MB of rows with all their features.
ROWS_PER_TASK = 200_000


def broadcast_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD))
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", str(value).strip().lower()).groups()
    return max(int(number) * 1024 ** " kmgtp".index(unit or " "), 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its counted size is under the session's threshold.

    The count is one cheap job over a side that is small by design (one row
    per file, per folder or per cohort); when it is not small, the join is
    left to a shuffle, where adaptive execution can still split skewed keys.
    """
    limit = broadcast_threshold(df)
    if limit == 0:
        return df
    rows = df.count()
    if rows * len(df.columns) * BYTES_PER_VALUE <= limit:
        return F.broadcast(df)
    return df


def deal_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` with equal ``keys`` together, in as many partitions as its number of ``rows`` asks for.

    With a fixed number of partitions, tasks grow with the data until their
    sorts spill to disk.  Few rows are left to adaptive execution.
    """
    partitions = math.ceil(rows / ROWS_PER_TASK)
    if partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(partitions, *keys)
