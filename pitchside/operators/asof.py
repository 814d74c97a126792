"""As-of lookups: the latest known row before a point in a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, known: DataFrame, by: list[str], at: str, order: list[str], values: list[str]) -> DataFrame:
    """Each distinct (``by``, ``at``) of ``asked`` with the ``values`` of the last row of ``known`` whose ``at`` is lower.

    Rows of one ``by`` with the same ``at`` are told apart by ``order``.  Both
    sides are put in one sequence and the last row is carried forward, so the
    work grows with the number of rows, not of pairs.  Values are NULL where
    nothing is known yet.  No side may have NULLs in ``by`` or ``at``.
    """
    questions = asked.select(*by, at).distinct().withColumn("_known", F.lit(None))
    # The values come first: columns to order by may be among them.
    facts = known.select(*by, at, *order, F.struct(*values).alias("_known"))
    both = facts.unionByName(questions, allowMissingColumns=True)
    # A question goes before the facts of its own place, which it must not see.
    place = Window.partitionBy(*by).orderBy(at, F.col("_known").isNotNull(), *[F.col(c).asc_nulls_last() for c in order])
    latest = F.last("_known", ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("_latest", latest).filter(F.col("_known").isNull()).select(*by, at, *[F.col(f"_latest.{v}").alias(v) for v in values])
