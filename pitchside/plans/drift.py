"""How far the model's inputs and label have moved from the seasons it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.ranks import ranked_values
from pitchside.plans.model import season_split, training_rows
from pitchside.schema import LABEL, MODEL_FEATURES
from pitchside.session import fresh_folder

GROUP = ["season", "gameweek", "feature"]


def feature_drift(rows: DataFrame, columns: tuple[str, ...] = (*MODEL_FEATURES, LABEL)) -> DataFrame:
    """Each column of every later gameweek set against the same gameweek number of the training seasons.

    ``drift`` is the greatest gap between the two cumulative distributions: 0
    when they are equal, 1 when their ranges don't overlap, NULL when a side has
    no values.  Values are rounded to nine decimals; NULLs are left out.
    """
    spark = rows.sparkSession
    listed = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 9).alias("value")) for c in columns])
    later = F.when(F.col("split") != "train", F.col("season")).alias("season")
    counted = season_split(rows).select(later, "gameweek", F.inline(listed)).groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("times"))
    folder = fresh_folder(spark, "drift")
    counted.write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")

    observed = counted.filter(F.col("season").isNotNull())
    groups = observed.select(*GROUP).distinct()
    base = counted.filter(F.col("season").isNull()).drop("season").join(broadcast_if_small(groups), ["gameweek", "feature"])
    none = F.lit(0).cast("long")
    sides = observed.select(*GROUP, "value", F.col("times").alias("here"), none.alias("there")).unionByName(
        base.select(*GROUP, "value", none.alias("here"), F.col("times").alias("there"))
    )
    sides.groupBy(*GROUP, "value").agg(F.sum("here").alias("here"), F.sum("there").alias("there")).write.parquet(f"{folder}/sides")
    sides = spark.read.parquet(f"{folder}/sides")

    known = lambda times: F.when(F.col("value").isNotNull(), F.col(times)).otherwise(0)
    mean = lambda times: F.try_divide(F.sum(F.col("value") * F.col(times)), F.sum(known(times)))
    totals = sides.groupBy(*GROUP).agg(
        F.sum(known("here")).alias("rows"), F.sum(known("there")).alias("base_rows"),
        mean("here").alias("mean"), mean("there").alias("base_mean"),
    )
    # Shares on a common denominator are whole numbers: their running sum is the exact gap up to a value.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    gap = (whole("here") * whole("base_rows") - whole("there") * whole("rows")).cast("decimal(38,0)")
    gaps = sides.filter(F.col("value").isNotNull()).join(broadcast_if_small(totals), GROUP).select(*GROUP, "value", gap.alias("times"))
    greatest = ranked_values(gaps, GROUP, "value").groupBy(*GROUP).agg(F.max(F.abs(F.col("below") + F.col("times"))).cast("double").alias("_gap"))
    share = F.try_divide("_gap", F.col("rows").cast("double") * F.col("base_rows"))
    return totals.join(greatest, GROUP, "left").select(*GROUP, "rows", "base_rows", "mean", "base_mean", share.alias("drift"))


def run_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    return feature_drift(training_rows(spark, tables))
