"""Profiles of the feature table: coverage, label distribution, correlations, issues.

Each report is one aggregate over the feature rows (plus a reshape), so the
feature table is scanned once per report and nothing is collected to the
driver.  Wide reports are reshaped with ``inline`` over an array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import decode_position, share_pct
from pitchside.functions.stats import pearson, quantiles
from pitchside.operators.ranks import count_values, exact_quantiles
from pitchside.plans.features import feature_table_by_appearance
from pitchside.plans.staging import stage_gameweeks
from pitchside.schema import BIG_HAUL_POINTS, CORRELATED_FEATURES, HUGE_HAUL_POINTS, PROFILED_FEATURES
from pitchside.sources.tables import read_raw


def _label():
    return F.col("next_gw_points")


def feature_overview(feat: DataFrame) -> DataFrame:
    """Rows, players, seasons, season-gameweeks and gameweek range."""
    return feat.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("player_name").cast("bigint").alias("unique_players"),
        F.count_distinct("season").cast("bigint").alias("seasons"),
        F.count_distinct("season", "gameweek").cast("bigint").alias("unique_gameweeks"),
        F.min("gameweek").alias("min_gw"),
        F.max("gameweek").alias("max_gw"),
    )


def target_profile(feat: DataFrame) -> DataFrame:
    """Mean, deviation, range, median, and blank (exactly 0) and haul counts of the label."""
    out = feat.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(_label()).alias("avg_points"),
        F.stddev_samp(_label()).alias("std_points"),
        F.min(_label()).alias("min_points"),
        F.max(_label()).alias("max_points"),
        F.median(_label()).cast("double").alias("median_points"),
        F.count_if(_label() == 0).alias("blanks"),
        F.count_if(_label() >= BIG_HAUL_POINTS).alias("big_hauls"),
        F.count_if(_label() >= HUGE_HAUL_POINTS).alias("huge_hauls"),
    )
    return out.select(
        "avg_points", "std_points", "min_points", "max_points", "median_points",
        "blanks", share_pct("blanks", "_rows").alias("blank_pct"),
        "big_hauls", share_pct("big_hauls", "_rows").alias("big_haul_pct"),
        "huge_hauls", share_pct("huge_hauls", "_rows").alias("huge_haul_pct"),
    )


def position_profile(feat: DataFrame) -> DataFrame:
    """Per stored position text: code, decoded label, rows, mean label, mean form, players."""
    return feat.groupBy("position_encoded", "position").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(_label()).alias("avg_next_points"),
        F.avg("avg_points_5gw").alias("avg_form"),
        F.count_distinct("player_name").cast("bigint").alias("unique_players"),
    ).select(
        "position_encoded", "position", decode_position("position_encoded").alias("position_label"),
        "records", "avg_next_points", "avg_form", "unique_players",
    )


def feature_completeness(feat: DataFrame) -> DataFrame:
    """Non-null counts of key features, positive form and enough history, with shares."""
    counts = {
        "has_form": F.count("avg_points_5gw"),
        "has_team_form": F.count("team_form"),
        "has_position_rank": F.count("position_percentile"),
        "positive_form": F.count_if(F.col("avg_points_5gw") > 0),
        "enough_games": F.count_if(F.col("games_played_to_date") >= 5),
    }
    out = feat.agg(F.count(F.lit(1)).alias("total"), *[v.alias(k) for k, v in counts.items()])
    cols = ["total"]
    for k in counts:
        cols += [k, share_pct(k, "total").alias(f"{k}_pct")]
    return out.select(*cols)


def season_profile(feat: DataFrame) -> DataFrame:
    """Per season: rows, distinct players, mean label and distinct gameweeks."""
    return feat.groupBy("season").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("player_name").cast("bigint").alias("players"),
        F.avg(_label()).alias("avg_next_points"),
        F.count_distinct("gameweek").cast("bigint").alias("gameweeks"),
    )


def target_correlations(feat: DataFrame, features: list[str] = CORRELATED_FEATURES) -> DataFrame:
    """Pearson correlation of each feature with the label over rows with form, ranked by magnitude.

    One aggregate computes all correlations; ranks are taken over the handful of result rows.
    """
    rows = feat.filter(F.col("avg_points_5gw").isNotNull())
    wide = rows.agg(*[pearson(F.col(f).cast("double"), _label().cast("double")).alias(f) for f in features])
    long = wide.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("correlation")) for f in features]))
    )
    rank = F.rank().over(Window.orderBy(F.abs("correlation").desc_nulls_last()))
    return long.select("feature", "correlation", rank.cast("int").alias("magnitude_rank"))


def sampled_target_correlations(feat: DataFrame, cap: int = 10_000, seed: int = 42) -> DataFrame:
    """As :func:`target_correlations`, on a capped, reproducible sample of feature rows.

    Rows are ordered by a seeded hash of their identity, so the sample is
    uniform and the same on every run whatever the partitioning.
    """
    rows = feat.filter(F.col("avg_points_5gw").isNotNull())
    ident = F.xxhash64(F.lit(seed), *[F.col(c) for c in feat.columns])
    needed = dict.fromkeys(["next_gw_points", "avg_points_5gw", *CORRELATED_FEATURES])
    sample = rows.select(*needed, ident.alias("_place")).orderBy("_place").limit(cap)
    return target_correlations(sample)


def feature_issues(feat: DataFrame) -> DataFrame:
    """Counts of suspicious values and whether any issue exists."""
    checks = {
        "missing_form": F.col("avg_points_5gw").isNull(),
        "negative_form": F.col("avg_points_5gw") < 0,
        "negative_target": _label() < 0,
        "insufficient_games": F.col("games_played_to_date") < 3,
        "zero_value": F.col("player_value") == 0,
    }
    out = feat.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    return out.select(*checks, F.greatest(*[F.col(k) > 0 for k in checks]).alias("has_issues"))


def feature_distributions(
    feat: DataFrame, features: list[str] = PROFILED_FEATURES, approximate: bool = False
) -> DataFrame:
    """Min, quartiles, median, mean, max and sample deviation of each feature's non-null values.

    Every statistic comes from counts of each feature's values, which no task
    holds whole.  ``approximate`` takes the quartiles from mergeable sketches of
    the rows instead.
    """
    listed = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    shares = [0.25, 0.5, 0.75]
    rows = feat.select(F.inline(listed))
    counts = count_values(rows, ["feature"], "value")
    if approximate:
        quartiles = rows.groupBy("feature").agg(quantiles("value", shares, approximate=True).alias("quantiles"))
    else:
        quartiles = exact_quantiles(counts, ["feature"], "value", shares)
    value, times = F.col("value"), F.col("times")
    # One row per feature, so broadcasting these is always safe.
    means = counts.groupBy("feature").agg((F.sum(value * times) / F.sum(times)).alias("mean"))
    off = value - F.col("mean")
    spread = F.sqrt(F.try_divide(F.sum(off * off * times), F.sum(times) - 1))
    found = counts.join(F.broadcast(means), "feature").groupBy("feature", "mean").agg(
        F.min(value).alias("min_val"), F.max(value).alias("max_val"), spread.alias("std_dev")
    )
    q = F.col("quantiles")
    return found.join(F.broadcast(quartiles), "feature").select(
        "feature", "min_val", q[0].cast("double").alias("q25"), q[1].cast("double").alias("median"), "mean",
        q[2].cast("double").alias("q75"), "max_val", "std_dev",
    )


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return feature_table_by_appearance(stage_gameweeks(read_raw(spark, tables)))


def run_feature_overview(spark: SparkSession, tables: str) -> DataFrame:
    return feature_overview(_features(spark, tables))


def run_target_profile(spark: SparkSession, tables: str) -> DataFrame:
    return target_profile(_features(spark, tables))


def run_position_profile(spark: SparkSession, tables: str) -> DataFrame:
    return position_profile(_features(spark, tables))


def run_feature_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return feature_completeness(_features(spark, tables))


def run_season_profile(spark: SparkSession, tables: str) -> DataFrame:
    return season_profile(_features(spark, tables))


def run_target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return target_correlations(_features(spark, tables))


def run_sampled_target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return sampled_target_correlations(_features(spark, tables))


def run_feature_issues(spark: SparkSession, tables: str) -> DataFrame:
    return feature_issues(_features(spark, tables))


def run_feature_distributions(spark: SparkSession, tables: str) -> DataFrame:
    return feature_distributions(_features(spark, tables))


def run_approx_feature_distributions(spark: SparkSession, tables: str) -> DataFrame:
    return feature_distributions(_features(spark, tables), approximate=True)
