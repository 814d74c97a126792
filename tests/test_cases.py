"""Hand-worked cases for the boundaries of staging, form, benchmarks and features.

All rows are made up for the tests.
"""

import math

import pytest

from pitchside.plans import benchmarks, features, form, staging, summary
from pitchside.schema import RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw rows from partial dicts; unspecified columns get neutral values."""
    base = {
        "element": 1, "name": "A", "position": "MID", "team": "T1", "league": "L", "season": "2020-21",
        "GW": 1, "fixture": 1, "opponent_team": 2, "was_home": True, "kickoff_time": "2020-09-01T15:00:00Z",
        "minutes": 90, "total_points": 2, "goals_scored": 0, "assists": 0, "clean_sheets": 0,
        "goals_conceded": 0, "own_goals": 0, "penalties_saved": 0, "penalties_missed": 0, "yellow_cards": 0,
        "red_cards": 0, "saves": 0, "bonus": 0, "bps": 0, "influence": 0.0, "creativity": 0.0, "threat": 0.0,
        "ict_index": 0.0, "value": 50, "selected": 100, "transfers_in": 0, "transfers_out": 0,
        "transfers_balance": 0, "team_h_score": 1, "team_a_score": 0, "source_file": "L/2020-21/gws/merged_gw.csv",
        "loaded_at": None,
    }
    cols = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], RAW_SCHEMA)


def test_minute_bands(spark):
    rows = [{"minutes": m, "fixture": i} for i, m in enumerate([None, 15, 16, 29, 30, 59, 60, 91])]
    out = staging.stage_gameweeks(raw_rows(spark, rows)).orderBy("fixture_id").collect()
    assert [r["appearance_type"] for r in out] == [
        "no_appearance", "no_appearance", "brief_appearance", "brief_appearance",
        "parital_game", "parital_game", "full_game", "full_game",
    ]
    assert [r["has_invalid_minutes"] for r in out] == [False] * 7 + [True]
    assert out[0]["minutes"] == 0


def test_match_results(spark):
    cases = [(True, 2, 1), (False, 2, 1), (None, 1, 1), (None, 2, 1), (True, None, None)]
    rows = [{"was_home": w, "team_h_score": h, "team_a_score": a, "fixture": i} for i, (w, h, a) in enumerate(cases)]
    out = staging.stage_gameweeks(raw_rows(spark, rows)).orderBy("fixture_id").collect()
    assert [r["match_result"] for r in out] == ["win", "loss", "draw", "loss", "loss"]
    assert [r["home_away"] for r in out] == ["home", "away", "unknown", "unknown", "home"]


def test_rows_missing_a_key_are_dropped(spark):
    rows = [{k: None} for k in ("name", "position", "team", "GW", "season")] + [{}]
    assert staging.stage_gameweeks(raw_rows(spark, rows)).count() == 1


def hand_form_rows():
    pts = [2, 6, 0, 10, 1, 15, 3]
    return [
        {"GW": g, "fixture": g, "total_points": p, "minutes": 0 if g == 3 else 90,
         "kickoff_time": f"2020-09-{g:02d}T15:00:00Z"}
        for g, p in zip(range(1, 8), pts)
    ]


def test_rolling_form(spark):
    out = form.player_form(staging.stage_gameweeks(raw_rows(spark, hand_form_rows()))).orderBy("gameweek").collect()
    assert [r["gameweek"] for r in out] == [1, 2, 4, 5, 6, 7]
    last = out[-1]
    assert last["avg_points_5gw"] == pytest.approx(7.0)
    assert last["avg_points_3gw"] == pytest.approx(19 / 3)
    assert last["season_points_to_date"] == 37
    assert last["games_played_to_date"] == 6
    assert last["blank_rate_5gw"] == pytest.approx(0.2)
    assert last["big_haul_rate_5gw"] == pytest.approx(0.4)
    assert last["points_stddev_5gw"] == pytest.approx(math.sqrt(31.5))
    assert out[0]["points_stddev_5gw"] is None


def test_labels(spark):
    out = form.next_appearance_label(staging.stage_gameweeks(raw_rows(spark, hand_form_rows())))
    assert sorted((r["gameweek"], r["next_gw_points"]) for r in out.collect()) == [(4, 1), (5, 15), (6, 3)]


def test_cohort_percentiles_and_ranks(spark):
    rows = [{"element": i, "name": f"P{i}", "total_points": p} for i, p in enumerate([1, 2, 6, 10])]
    out = benchmarks.position_benchmarks(staging.stage_gameweeks(raw_rows(spark, rows))).first()
    assert (out["median_position_points"], out["p75_position_points"]) == (4.0, 7.0)
    assert out["p90_position_points"] == pytest.approx(8.8)
    rows = [{"element": i, "name": f"P{i}", "total_points": p} for i, p in enumerate([10, 2, 2])]
    rows.append({"element": 9, "name": "Solo", "position": "GK", "total_points": 4})
    ranks = {
        r["player_name"]: r["points_percentile_in_position"]
        for r in benchmarks.position_benchmarks(staging.stage_gameweeks(raw_rows(spark, rows))).collect()
    }
    assert ranks == {"P0": 0.0, "P1": 0.5, "P2": 0.5, "Solo": 0.0}


def test_venue_form(spark):
    rows = [
        {"GW": 1, "fixture": 1, "was_home": False, "total_points": 40},
        {"GW": 2, "fixture": 2, "was_home": True, "total_points": 60},
        {"GW": 3, "fixture": 3, "was_home": False, "total_points": 20},
    ]
    out = form.team_form(staging.stage_gameweeks(raw_rows(spark, rows))).orderBy("gameweek").collect()
    assert [r["home_form_10gw"] for r in out] == [None, 60.0, 60.0]
    assert [r["away_form_10gw"] for r in out] == [40.0, 40.0, 30.0]


def test_double_gameweek_grains(spark):
    rows = [{"GW": g, "fixture": f, "was_home": h, "total_points": f, "kickoff_time": f"2020-09-{f:02d}T15:00:00Z"}
            for f, (g, h) in enumerate([(1, True), (2, True), (3, True), (4, True), (4, False), (5, True)], start=1)]
    staged = staging.stage_gameweeks(raw_rows(spark, rows))
    assert features.feature_table(staged, grain="appearance").filter("gameweek = 4").count() == 2
    (double,) = features.feature_table_by_gameweek(staged).filter("gameweek = 4").collect()
    # Fixtures 4 and 5 fall in gameweek 4; the label comes from fixture 6.
    assert (double["fixture_id"], double["current_points"], double["next_gw_points"]) == (5, 4 + 5, 6)
    assert double["avg_points_3gw"] == pytest.approx(4.0)


def test_one_delivery_of_each_row(spark):
    rows = [{"element": e, "fixture": 1, "source_file": f, "total_points": p} for e, f, p in [
        (1, "PL/2020-21/gws/gw1.csv", 1), (1, "PL/2020-21/gws/merged_gw.csv", 2), (1, "PL/2020-21/gws/merged_gw.csv", 2),
        (2, "PL/2020-21/gws/gw2.csv", 3), (2, "PL/2020-21/gws/gw1.csv", 4)]]
    kept = features.one_delivery_each(raw_rows(spark, rows)).select("element", "total_points").collect()
    assert sorted(map(tuple, kept)) == [(1, 2), (2, 4)]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_gameweek_features_have_one_row_per_key(spark, request, dataset):
    table = features.run_feature_table_by_gameweek(spark, request.getfixturevalue(dataset)).cache()
    assert table.count() == table.select("player_name", "season", "gameweek").distinct().count() > 0


def test_team_form_per_fixture(spark):
    rows = [
        {"element": 1, "GW": 1, "fixture": 1, "was_home": True, "total_points": 4},
        {"element": 2, "GW": 1, "fixture": 1, "was_home": True, "total_points": 2},
        {"element": 3, "GW": 2, "fixture": 1, "was_home": None, "total_points": 3},
        {"element": 1, "GW": 1, "fixture": 2, "was_home": True, "total_points": 5, "kickoff_time": "2030-01-01T15:00:00Z"},
    ]
    first, second = form.team_fixture_form(staging.stage_gameweeks(raw_rows(spark, rows))).orderBy("fixture_id").collect()
    assert (first["gameweek"], first["home_away"], first["players_used"], first["team_total_points"]) == (1, "home", 3, 9)
    assert (first["avg_player_points"], second["team_form_5gw"], second["home_form_10gw"]) == (3.0, 7.0, 7.0)
    assert second["away_form_10gw"] is None


def test_namesakes_share_history_and_team_change_splits_summary(spark):
    rows = [
        {"element": 1, "GW": 1, "fixture": 1, "team": "T1"},
        {"element": 2, "GW": 2, "fixture": 2, "team": "T1"},
        {"element": 1, "GW": 3, "fixture": 3, "team": "T2"},
    ]
    staged = staging.stage_gameweeks(raw_rows(spark, rows))
    counts = [r["games_played_to_date"] for r in form.player_form(staged).orderBy("gameweek").collect()]
    assert counts == [1, 2, 3]
    teams = sorted((r["team_name"], r["games_played"]) for r in summary.player_summary(staged).collect())
    assert teams == [("T1", 2), ("T2", 1)]


def test_price_fill_and_value_per_point(spark):
    rows = [
        {"name": "NoPrice", "element": 1, "value": None, "total_points": 4},
        {"name": "Zero", "element": 2, "value": 50, "total_points": 0},
    ]
    history = []
    for r in rows:
        for g in range(1, 5):
            history.append({**r, "GW": g, "fixture": g * 10 + r["element"]})
    feat = {r["player_name"]: r for r in features.feature_table(staging.stage_gameweeks(raw_rows(spark, history))).collect()}
    assert feat["NoPrice"]["player_value"] == 5.0 and feat["NoPrice"]["value_per_point"] is None
    assert feat["Zero"]["value_per_point"] == 999.0


def test_opponent_id_list_is_numeric_and_distinct(spark):
    from pitchside.plans import opponents

    rows = [{"fixture": i, "opponent_team": o} for i, o in enumerate([10, 2, 1, 2, None])]
    out = opponents.opponents_faced(raw_rows(spark, rows)).first()
    assert out["opponent_ids"] == "1, 2, 10"
    assert (out["unique_opponents_faced"], out["lowest_opponent_id"], out["highest_opponent_id"]) == (3, 1, 10)


def test_abbreviate(spark):
    from pitchside.functions.columns import abbreviate

    df = spark.createDataFrame([("x" * 50,), ("y" * 51,), (None,)], "t string")
    out = [r[0] for r in df.select(abbreviate("t")).collect()]
    assert out == ["x" * 50, "y" * 50 + "...", None]
