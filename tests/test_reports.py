"""Rule checks, load audits, opponent reports and feature profiles against their reference SQL."""

import pytest

from pitchside.plans import opponents, profiling, quality

JOBS = {
    "source_rule_check": quality.run_source_rule_check,
    "store_rule_failures": quality.run_store_rule_failures,
    "position_value_failures": quality.run_position_value_failures,
    "range_failures": quality.run_range_failures,
    "verify_load": quality.run_verify_load,
    "load_summary": quality.run_load_summary,
    "season_completeness": quality.run_season_completeness,
    "opponent_coverage": opponents.run_opponent_coverage,
    "opponents_by_season": opponents.run_opponents_by_season,
    "matchup_counts": opponents.run_matchup_counts,
    "venue_balance": opponents.run_venue_balance,
    "candidate_team_ids": opponents.run_candidate_team_ids,
    "opponents_faced": opponents.run_opponents_faced,
    "feature_overview": profiling.run_feature_overview,
    "target_profile": profiling.run_target_profile,
    "position_profile": profiling.run_position_profile,
    "feature_completeness": profiling.run_feature_completeness,
    "season_profile": profiling.run_season_profile,
    "target_correlations": profiling.run_target_correlations,
    "feature_issues": profiling.run_feature_issues,
    "feature_distributions": profiling.run_feature_distributions,
}


def test_approx_load_counts_close_to_exact(spark, odd):
    exact = quality.run_verify_load(spark, odd).first().asDict()
    approx = quality.run_approx_load_counts(spark, odd).first().asDict()
    assert approx["total_rows"] == exact["total_rows"]
    for k in ("unique_players", "seasons", "unique_gameweeks"):
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]


def test_approx_distributions_within_rank_tolerance(spark, odd):
    feat = profiling._features(spark, odd)
    approx = {r["feature"]: r for r in profiling.feature_distributions(feat, approximate=True).collect()}
    exact = {r["feature"]: r for r in profiling.feature_distributions(feat).collect()}
    assert approx.keys() == exact.keys()
    for f, row in approx.items():
        values = sorted(v[0] for v in feat.select(f).dropna().collect())
        n = len(values)
        for col, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            target = q * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (f, col)
            slack = max(1, 0.01 * n)
            assert any(abs(r - target) <= slack for r in ranks), (f, col)
        for col in ("min_val", "max_val", "mean", "std_dev"):
            assert row[col] == pytest.approx(exact[f][col], rel=1e-9)


def test_sampled_correlations_are_reproducible(spark, tiny):
    a = profiling.run_sampled_target_correlations(spark, tiny).toPandas()
    b = profiling.run_sampled_target_correlations(spark, tiny).toPandas()
    assert a.equals(b)
    assert len(a) == 11
