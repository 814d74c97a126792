"""Physical-plan properties the jobs rely on at scale."""


import pytest

from pitchside.operators.dedup import keep_first
from pitchside.plans import benchmarks, features, form, opponents, quality, staging, summary
from pitchside.sources.tables import read_raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") + plan.count(
        "Exchange SinglePartition"
    )


def test_staging_has_no_shuffle_and_pushes_key_filters(spark, tiny):
    df = staging.run_stage_gameweeks(spark, tiny)
    plan = plan_of(df)
    assert exchanges(plan) == 0
    pushed = [line for line in formatted(df).splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(name)" in pushed[0] and "IsNotNull(GW)" in pushed[0]


def test_player_form_and_label_share_one_exchange(spark, tiny):
    raw = read_raw(spark, tiny)
    staged = staging.stage_gameweeks(raw)
    assert exchanges(plan_of(form.player_form(staged))) == 1
    assert exchanges(plan_of(form.next_appearance_label(staged))) == 1


def test_scan_reads_only_needed_columns(spark, tiny):
    text = formatted(opponents.run_opponents_by_season(spark, tiny))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "opponent_team" in schema and "season" in schema and "name" not in schema


@pytest.mark.parametrize(
    "job",
    [
        staging.run_team_seasons,
        form.run_team_form,
        benchmarks.run_position_benchmarks,
        summary.run_player_summary,
        features.run_feature_table_by_appearance,
        quality.run_source_rule_check,
    ],
)
def test_no_python_in_core_jobs(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cohort_ranks_do_not_window_over_appearances(spark, tiny):
    # The only windows over cohorts run on the (cohort, value) histograms, after an aggregate.
    plan = plan_of(benchmarks.run_position_benchmarks(spark, tiny))
    assert "percent_rank" not in plan


def test_deliveries_are_told_apart_once_for_all_features(spark, tiny):
    plan = plan_of(features.run_feature_table(spark, tiny))
    assert "source_file" not in plan
    assert "transfers_in" not in plan


def test_first_rows_are_chosen_without_shuffling_a_column_twice(spark):
    rows = spark.createDataFrame([(1, "b", 5.0), (1, "a", 7.0), (1, None, 1.0), (None, "c", 2.0)], "k long, o string, v double")
    first = keep_first(rows, ["k"], ["o"])
    assert sorted(map(tuple, first.collect()), key=str) == [(1, "a", 7.0), (None, "c", 2.0)]
    assert "min_by" not in plan_of(first)
