"""Declared source rules and post-load audits of the raw table.

A rule selects its failing rows.  NULL passes the value and range rules, and
range bounds are inclusive.  All rule counts come from one scan: a single
aggregate of conditional counts, reshaped into one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import period_key, sorted_text_list
from pitchside.schema import POSITIONS
from pitchside.session import fresh_folder
from pitchside.sources.tables import read_raw


@dataclass(frozen=True)
class Rule:
    name: str
    column: str
    severity: str
    kind: str
    low: int | None = None
    high: int | None = None

    def fails(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(*POSITIONS)
        return c.isNotNull() & ~c.between(self.low, self.high)


# The seven declared rules on the raw table; only the minutes range warns.
SOURCE_RULES = [
    Rule("not_null_name", "name", "error", "not_null"),
    Rule("not_null_position", "position", "error", "not_null"),
    Rule("not_null_team", "team", "error", "not_null"),
    Rule("not_null_GW", "GW", "error", "not_null"),
    Rule("accepted_values_position", "position", "error", "accepted_values"),
    Rule("accepted_range_GW", "GW", "error", "accepted_range", 1, 38),
    Rule("accepted_range_minutes", "minutes", "warn", "accepted_range", 0, 90),
]


def source_rule_check(raw: DataFrame, rules: list[Rule] = SOURCE_RULES) -> DataFrame:
    """One row per rule: failures, severity and status ('pass', 'warn' or 'fail').

    A value rule counts distinct offending values; the others count failing rows.
    """
    counts = []
    for r in rules:
        if r.kind == "accepted_values":
            counts.append(F.count_distinct(F.when(r.fails(), F.col(r.column))).alias(r.name))
        else:
            counts.append(F.count_if(r.fails()).alias(r.name))
    totals = raw.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.severity).alias("severity"),
                F.col(r.name).cast("bigint").alias("failures"),
            )
            for r in rules
        ]
    )
    out = totals.select(F.inline(rows))
    status = (
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    )
    return out.select("rule", "column_name", "severity", "failures", status.alias("status"))


FAILURE_COLUMNS = ["element", "name", "position", "team", "season", "GW", "fixture", "minutes", "source_file"]


def rule_failures(raw: DataFrame, rules: list[Rule] = SOURCE_RULES) -> DataFrame:
    """One row per (rule, failing raw row), with the identifying raw columns."""
    broken = F.filter(
        F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return (
        raw.select(*FAILURE_COLUMNS, broken.alias("_broken"))
        .filter(F.size("_broken") > 0)
        .select(F.explode("_broken").alias("rule"), *FAILURE_COLUMNS)
    )


def store_rule_failures(raw: DataFrame, path: str) -> DataFrame:
    """Write every rule failure to ``path``, one folder per rule, replacing earlier runs."""
    (
        rule_failures(raw)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("rule")
        .parquet(path)
    )
    stored = raw.sparkSession.read.parquet(path)
    return stored.select("rule", *FAILURE_COLUMNS)


def position_value_failures(raw: DataFrame) -> DataFrame:
    """Each non-null position label outside the accepted list, with its row count."""
    p = F.col("position")
    return raw.filter(p.isNotNull() & ~p.isin(*POSITIONS)).groupBy("position").agg(F.count(F.lit(1)).alias("rows"))


def range_failures(raw: DataFrame) -> DataFrame:
    """Out-of-range gameweeks and minutes, counted per column and value."""
    checks = [r for r in SOURCE_RULES if r.kind == "accepted_range"]
    bad = F.filter(
        F.array(
            *[
                F.when(r.fails(), F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).alias("bad_value")))
                for r in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(F.explode(bad).alias("_bad"))
        .groupBy("_bad.column_name", "_bad.bad_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def verify_load(raw: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows, distinct players, seasons and season-gameweek keys of the raw table.

    ``approximate`` swaps the exact distinct counts for mergeable sketches,
    which need no extra shuffle of the distinct values.
    """
    distinct = (lambda c: F.approx_count_distinct(c, rsd=0.01)) if approximate else F.count_distinct
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        distinct("name").cast("bigint").alias("unique_players"),
        distinct("season").cast("bigint").alias("seasons"),
        distinct(period_key("season", "GW")).cast("bigint").alias("unique_gameweeks"),
    )


def load_summary(raw: DataFrame, player: str = "name", gameweek: str = "GW") -> DataFrame:
    """Rows, sorted season list, distinct players and gameweek range."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        sorted_text_list("season").alias("season_list"),
        F.count_distinct(player).cast("bigint").alias("unique_players"),
        F.min(gameweek).alias("min_gw"),
        F.max(gameweek).alias("max_gw"),
    )


def season_completeness(raw: DataFrame) -> DataFrame:
    """Per season: rows, first and last gameweek and distinct gameweeks."""
    return raw.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("GW").alias("first_gw"),
        F.max("GW").alias("last_gw"),
        F.count_distinct("GW").cast("bigint").alias("distinct_gws"),
    )


def run_source_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    return source_rule_check(read_raw(spark, tables))


def run_store_rule_failures(spark: SparkSession, tables: str) -> DataFrame:
    return store_rule_failures(read_raw(spark, tables), fresh_folder(spark, "rule_failures"))


def run_position_value_failures(spark: SparkSession, tables: str) -> DataFrame:
    return position_value_failures(read_raw(spark, tables))


def run_range_failures(spark: SparkSession, tables: str) -> DataFrame:
    return range_failures(read_raw(spark, tables))


def run_verify_load(spark: SparkSession, tables: str) -> DataFrame:
    return verify_load(read_raw(spark, tables))


def run_approx_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    return verify_load(read_raw(spark, tables), approximate=True)


def run_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    return load_summary(read_raw(spark, tables))


def run_season_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return season_completeness(read_raw(spark, tables))
