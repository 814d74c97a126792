"""Games against similar opponents, set against a search of every game."""

import pytest
from pyspark.sql import functions as F

from pitchside.plans import next_opponent, similar_opponents
from pitchside.plans.features import one_delivery_each
from pitchside.plans.form import team_fixture_form
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.sources.tables import read_raw


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_similar_games_against_a_full_search(spark, request, dataset):
    raw = one_delivery_each(read_raw(spark, request.getfixturevalue(dataset))).filter("season IN ('2021-22', '2024-25')")
    found = similar_opponents.points_against_similar_opponents(raw).toPandas().set_index(["player_name", "season", "gameweek"])
    rows = next_opponent.next_opponent_strength(raw).collect()
    assert len(found) == len(rows) and found.similar_games.max() == 5 and found.similar_games.min() == 0

    staged = stage_gameweeks(raw, "league")
    names = {(r.league, r.season, r.team_id): r.team_name for r in next_opponent.team_id_map(raw).collect()}
    form = {}
    for r in team_fixture_form(staged, "kickoff_time").collect():
        form.setdefault((r.team_name, r.season), []).append((r.gameweek, r.kickoff_time or "~", r.fixture_id, r.defense_weakness_5gw))
    games = {}
    for a in appearances(staged).collect():
        earlier = [f for f in form.get((names.get((a.league, a.season, a.opponent_team)), a.season), ()) if f[0] < a.gameweek]
        if earlier:
            place = (a.gameweek, a.kickoff_time or "~", a.fixture_id, a.player_id)
            games.setdefault((a.player_name, a.season), []).append((place, max(earlier)[3], a.total_points, a.minutes))
    for r in rows[:: 1 + len(rows) // 1500]:
        near = []
        if r.opponent_defense_weakness is not None:
            so_far = sorted((g for g in games.get((r.player_name, r.season), ()) if g[0][0] <= r.gameweek), reverse=True)
            near = sorted(so_far, key=lambda g: round(abs(g[1] - r.opponent_defense_weakness), 9))[:5]
        row = found.loc[r.player_name, r.season, r.gameweek]
        assert row.similar_games == len(near)
        if near:
            mean = lambda k: sum(g[k] for g in near) / len(near)
            gap = abs(near[-1][1] - r.opponent_defense_weakness)
            assert (row.avg_points_similar, row.avg_minutes_similar, row.largest_gap) == pytest.approx((mean(2), mean(3), gap), abs=1e-8)


def test_later_matches_change_nothing(spark, tiny):
    raw = one_delivery_each(read_raw(spark, tiny)).filter("season = '2021-22'")
    later = F.col("GW") >= 20
    changed = raw.withColumns({c: F.when(later, F.col(c) + 5).otherwise(F.col(c)) for c in ("total_points", "goals_conceded")})
    # A row of gameweek 18 may have its next match in gameweek 19 or later, and sees neither.
    until = lambda df: sorted(map(str, similar_opponents.points_against_similar_opponents(df).filter("gameweek < 19").collect()))
    assert until(raw) == until(changed)


def test_opponents_are_named_once(spark, tiny, monkeypatch):
    calls = []
    named = next_opponent.team_id_map
    monkeypatch.setattr(next_opponent, "team_id_map", lambda raw: calls.append(raw) or named(raw))
    similar_opponents.points_against_similar_opponents(one_delivery_each(read_raw(spark, tiny)).filter("season = '2021-22'")).explain()
    assert len(calls) == 1 and not hasattr(similar_opponents, "team_id_map")
