"""The transform entry point: staging and intermediate views, stored marts, source rules.

Staging and intermediate models are lazy views; the feature and summary marts
are stored Parquet tables partitioned by season; the source rules run on the
raw table and their failures are stored by rule.  The staged rows are read
by several consumers, so they are checkpointed once instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.benchmarks import position_benchmarks
from pitchside.plans.features import feature_table
from pitchside.plans.form import player_form, team_form
from pitchside.plans.quality import source_rule_check, store_rule_failures
from pitchside.plans.staging import stage_gameweeks, team_seasons
from pitchside.plans.summary import player_summary
from pitchside.session import fresh_folder, storage_root
from pitchside.sources.tables import read_raw

VIEWS = {
    "stg_player_gameweeks": "staged rows",
    "stg_teams": "team-season overview",
    "int_player_rolling_stats": "rolling player form",
    "int_team_performance": "team form",
    "int_position_benchmarks": "position benchmarks",
}


def write_mart(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("season").parquet(path)


def build_marts(spark: SparkSession, raw: DataFrame, out: str, grain: str = "appearance") -> DataFrame:
    """Publish views and marts under ``out``; return one row per published object."""
    storage_root(spark)  # checkpoint() needs the session's checkpoint folder
    staged = stage_gameweeks(raw).checkpoint(eager=True)
    views = {
        "stg_player_gameweeks": staged,
        "stg_teams": team_seasons(raw),
        "int_player_rolling_stats": player_form(staged),
        "int_team_performance": team_form(staged),
        "int_position_benchmarks": position_benchmarks(staged),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    marts = {
        "mart_ml_features": feature_table(staged, grain=grain),
        "mart_player_summary": player_summary(staged),
    }
    for name, df in marts.items():
        write_mart(df, f"{out}/{name}")
    checks = source_rule_check(raw)
    checks.write.mode("overwrite").parquet(f"{out}/source_rule_check")
    store_rule_failures(raw, f"{out}/rule_failures")
    rows = [(name, "view", None) for name in views]
    rows += [(name, "table", f"{out}/{name}") for name in marts]
    rows += [("source_rule_check", "table", f"{out}/source_rule_check"), ("rule_failures", "table", f"{out}/rule_failures")]
    published = spark.createDataFrame(rows, "object string, kind string, location string")
    counts = None
    for name, kind, location in rows:
        if kind != "table":
            continue
        c = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return published.join(counts, on="object", how="left").orderBy("kind", "object")


def run_build_marts(spark: SparkSession, tables: str) -> DataFrame:
    return build_marts(spark, read_raw(spark, tables), fresh_folder(spark, "marts"))
