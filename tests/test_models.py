"""The staging, form, benchmark, summary and feature jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from pitchside.plans import benchmarks, features, form, staging, summary

JOBS = {
    "stage_gameweeks": staging.run_stage_gameweeks,
    "team_seasons": staging.run_team_seasons,
    "player_form": form.run_player_form,
    "next_appearance_label": form.run_next_appearance_label,
    "team_form": form.run_team_form,
    "position_benchmarks": benchmarks.run_position_benchmarks,
    "player_summary": summary.run_player_summary,
    "feature_table_by_appearance": features.run_feature_table_by_appearance,
}


def test_approx_position_quantiles_within_rank_tolerance(spark, odd):
    staged = staging.run_stage_gameweeks(spark, odd)
    approx = benchmarks.approx_position_quantiles(staged).collect()
    apps = staging.appearances(staged).groupBy("season", "gameweek", "position").agg(
        F.sort_array(F.collect_list("total_points")).alias("values")
    )
    exact = {(r["season"], r["gameweek"], r["position"]): r["values"] for r in apps.collect()}
    assert len(approx) == len(exact)
    for row in approx:
        values = exact[(row["season"], row["gameweek"], row["position"])]
        n = len(values)
        assert row["players_in_position"] == n
        for col, q in (("median_position_points", 0.5), ("p75_position_points", 0.75), ("p90_position_points", 0.9)):
            target = q * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (row, col)
