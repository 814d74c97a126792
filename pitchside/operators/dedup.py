"""Keep the first row of each key group under a total order.

Implemented as an aggregate of ``min(struct(order..., row...))`` per key,
which Spark computes partially before the shuffle: a key holding a large share
of the rows is reduced to one candidate per task instead of being sorted in a
single task, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last_keys(cols: list[str | Column]) -> list[Column]:
    """Struct fields that order ascending with NULLs after every value."""
    out = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.isNull().alias(f"_n{i}"))
        out.append(c.alias(f"_k{i}"))
    return out


def keep_first(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs compare equal): the first by ``order``.

    ``order`` is ascending with NULLs last.  Rows equal in every order column
    are told apart by the remaining columns, so the choice is deterministic.
    """
    # The minimum holds the whole row and no column twice, since every row is shuffled.
    placed = {c: F.col(f"_first._k{i}") for i, c in enumerate(order) if isinstance(c, str)}
    placed |= {k: F.col(f"_key_{k}") for k in keys}
    rest = [F.col(c) for c in df.columns if c not in placed]
    ordering = F.struct(*asc_nulls_last_keys(order), *rest)
    first = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.min(ordering).alias("_first"))
    return first.select(*[placed.get(c, F.col(f"_first.{c}")).alias(c) for c in df.columns])
