"""Exact ranks and percentiles of groups too large for one task.

Equal values are counted first.  Each group's distinct values are then split
into slices at sketched percentiles.  Rows before a value are those of lower
slices, from a small table of totals, and those before it in its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.session import fresh_folder

# Slices of a group; a task orders one slice's distinct values.
SLICES = 64
# Distinct values that one task may hold to find percentiles.
VALUES_AT_ONCE = 1_000_000


def count_values(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Each distinct value of a group with its ``times``, stored once; NULL values are left out."""
    folder = fresh_folder(rows.sparkSession, "value_counts")
    rows.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("times")).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def ranked_values(counts: DataFrame, by: list[str], value: str, slices: int = SLICES) -> DataFrame:
    """Counted values with the number of rows ``below`` each in its group."""
    cuts = counts.groupBy(*by).agg(F.percentile_approx(value, [k / slices for k in range(1, slices)]).alias("_cuts"))
    sliced = counts.join(broadcast_if_small(cuts), by).withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    lower = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*by, "_slice").agg(F.sum("times").alias("_rows")).select(
        *by, "_slice", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_lower")
    )
    within = Window.partitionBy(*by, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.col("_lower") + F.sum("times").over(within) - F.col("times")
    return sliced.join(broadcast_if_small(totals), [*by, "_slice"]).select(*by, value, "times", below.alias("below"))


def exact_quantiles(counts: DataFrame, by: list[str], value: str, shares: list[float], slices: int = SLICES) -> DataFrame:
    """One row per group of counted values: the ``quantiles`` at ``shares``, interpolated between neighbours."""
    if counts.count() <= VALUES_AT_ONCE:
        return counts.groupBy(*by).agg(F.percentile(value, F.array(*map(F.lit, shares)), F.col("times")).alias("quantiles"))
    ranked = ranked_values(counts, by, value, slices)
    last = counts.groupBy(*by).agg((F.sum("times") - 1).alias("_last"))
    placed = ranked.join(broadcast_if_small(last), by)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("times")), F.col(value)))

    found = []
    for share in shares:
        spot = F.col("_last") * F.lit(share)
        low, high = at(F.floor(spot)), at(F.ceil(spot))
        part = F.max(spot - F.floor(spot))
        found.append(low + (high - low) * part)
    return placed.groupBy(*by).agg(F.array(*found).alias("quantiles"))
