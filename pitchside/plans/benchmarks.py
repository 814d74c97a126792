"""Position benchmarks: each appearance against its season-gameweek-position cohort.

Cohorts grow with the number of players, so nothing here sorts a cohort in
one task.  Rows are first counted per (cohort, points) and (cohort, minutes)
with partial aggregates; means, maximum, exact percentiles and descending
percent ranks are then derived from those small histograms and joined back to
the appearances.  Adaptive execution broadcasts the histograms when they are
small and falls back to a shuffle join when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.stats import quantiles
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.sources.tables import read_raw

COHORT = ["season", "gameweek", "position"]
COHORT_PERCENTILES = {"median_position_points": 0.5, "p75_position_points": 0.75, "p90_position_points": 0.9}


def value_histogram(apps: DataFrame, value: str) -> DataFrame:
    """Rows per (cohort, value) with cohort size, sum, maximum and cumulative counts."""
    hist = apps.groupBy(*COHORT, value).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*COHORT)
    asc = Window.partitionBy(*COHORT).orderBy(F.col(value).asc())
    desc = Window.partitionBy(*COHORT).orderBy(F.col(value).desc())
    return hist.select(
        "*",
        F.sum("rows").over(whole).alias("n"),
        F.sum(F.col(value) * F.col("rows")).over(whole).alias("total"),
        F.max(value).over(whole).alias("top"),
        F.sum("rows").over(asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.coalesce(F.sum("rows").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("greater"),
    )


def percent_rank_desc(hist: DataFrame) -> F.Column:
    """(rows with a strictly greater value) / (n - 1); 0 for a cohort of one."""
    return F.when(F.col("n") > 1, F.col("greater") / (F.col("n") - 1)).otherwise(F.lit(0.0))


def histogram_quantile(value: str, q: float) -> F.Column:
    """Exact quantile from a cumulative histogram, interpolating between order statistics.

    The k-th smallest value (0-based) is the one whose cumulative count first exceeds k.
    """
    whole = Window.partitionBy(*COHORT)
    pos = F.col("n").cast("double") - 1.0
    pos = pos * q
    lo_k, hi_k = F.floor(pos), F.ceil(pos)
    before = F.col("upto") - F.col("rows")

    def kth(k: F.Column) -> F.Column:
        return F.max(F.when((before <= k) & (F.col("upto") > k), F.col(value))).over(whole)

    lo, hi = kth(lo_k), kth(hi_k)
    return lo + (pos - lo_k) * (hi - lo)


def points_benchmarks(apps: DataFrame) -> DataFrame:
    """Per (cohort, points): cohort mean, maximum, size, percentiles and the points rank."""
    hist = value_histogram(apps, "total_points")
    return hist.select(
        *COHORT,
        "total_points",
        (F.col("total") / F.col("n")).alias("avg_position_points"),
        F.col("top").alias("max_position_points"),
        F.col("n").alias("players_in_position"),
        *[histogram_quantile("total_points", q).alias(name) for name, q in COHORT_PERCENTILES.items()],
        percent_rank_desc(hist).alias("points_percentile_in_position"),
    )


def minutes_benchmarks(apps: DataFrame) -> DataFrame:
    """Per (cohort, minutes): cohort mean minutes and the minutes rank."""
    hist = value_histogram(apps, "minutes")
    return hist.select(
        *COHORT,
        "minutes",
        (F.col("total") / F.col("n")).alias("avg_position_minutes"),
        percent_rank_desc(hist).alias("minutes_percentile_in_position"),
    )


BENCHMARK_COLUMNS = [
    "player_name", "season", "gameweek", "position", "player_id", "fixture_id", "total_points", "minutes",
    "avg_position_points", "max_position_points", "avg_position_minutes", "players_in_position",
    "median_position_points", "p75_position_points", "p90_position_points",
    "points_percentile_in_position", "minutes_percentile_in_position",
]


def with_position_benchmarks(apps: DataFrame, minutes: bool = True) -> DataFrame:
    """Appearances joined to their cohort's points (and minutes) benchmarks.

    Every appearance has exactly one row in each histogram, which is built from
    the same appearances, so a left join returns the same rows as an inner one
    while fixing the small histogram as the side to broadcast.
    """
    out = apps.join(points_benchmarks(apps), on=[*COHORT, "total_points"], how="left")
    if minutes:
        out = out.join(minutes_benchmarks(apps), on=[*COHORT, "minutes"], how="left")
    return out


def position_benchmarks(staged: DataFrame) -> DataFrame:
    """Each appearance with its cohort means, maximum, exact percentiles and percent ranks."""
    return with_position_benchmarks(appearances(staged)).select(*BENCHMARK_COLUMNS)


def approx_position_quantiles(staged: DataFrame) -> DataFrame:
    """Cohort size and approximate median, 75th and 90th percentiles of points.

    For cohorts too large for exact quantiles: a mergeable sketch per cohort
    with a rank error far below one percent.
    """
    qs = quantiles("total_points", list(COHORT_PERCENTILES.values()), approximate=True)
    return (
        appearances(staged)
        .groupBy(*COHORT)
        .agg(F.count(F.lit(1)).alias("players_in_position"), qs.alias("_q"))
        .select(
            *COHORT,
            "players_in_position",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(COHORT_PERCENTILES)],
        )
    )


def run_position_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    return position_benchmarks(stage_gameweeks(read_raw(spark, tables)))


def run_approx_position_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_position_quantiles(stage_gameweeks(read_raw(spark, tables)))
