"""Team ids, as-of lookups, opponent strength, the player directory and availability."""

import random

import pytest
from pyspark.sql import functions as F

from pitchside.operators.asof import latest_before
from pitchside.plans import next_opponent, players
from pitchside.plans.features import feature_table_by_gameweek, one_delivery_each
from pitchside.plans.staging import stage_gameweeks
from pitchside.sources.tables import read_raw
from pitchside.sqltext import sql_text
from tests.conftest import assert_frames_match, run_sql

JOBS = {
    "team_id_map": next_opponent.run_team_id_map,
    "player_directory": players.run_player_directory,
    "availability_trends": players.run_availability_trends,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, dataset):
    tables = request.getfixturevalue(dataset)
    assert_frames_match(JOBS[name](spark, tables).toPandas(), run_sql(tables, sql_text(name)))


def test_team_ids_by_votes(spark):
    # Fixture 3 has a stray row of C; id 9 has no other team in its fixture.
    rows = [("L", "s", f, t, o, True) for f, t, o in [
        (1, "A", 2), (1, "B", 1), (1, "B", 1), (2, "A", 2), (2, "B", 1), (3, "C", 1), (3, "B", 1), (3, "A", 2), (4, "A", 9), (5, None, 7), (6, "Z", 8), (6, "Y", 8),
    ]]
    raw = spark.createDataFrame(rows, "league string, season string, fixture long, team string, opponent_team long, was_home boolean")
    found = {r.team_id: (r.team_name, r.supporting_fixtures) for r in next_opponent.team_id_map(raw).collect()}
    assert found == {1: ("A", 3), 2: ("B", 3), 7: (None, 0), 8: ("Y", 1), 9: (None, 0)}


def test_latest_before_against_looking_at_every_row(spark):
    rng = random.Random(8)
    known = [(rng.choice("ab"), rng.randint(1, 9), i, rng.choice([None, i * 10])) for i in range(25)]
    asked = [(k, at) for k in "abc" for at in range(0, 12)] * 2
    found = latest_before(
        spark.createDataFrame(asked, "k string, at long"), spark.createDataFrame(known, "k string, at long, i long, v long"),
        by=["k"], at="at", order=["i"], values=["v"],
    )
    want = {(k, at): max(((a, i, v) for key, a, i, v in known if key == k and a < at), default=(0, 0, None), key=lambda x: x[:2])[2] for k, at in asked}
    assert {(r.k, r.at): r.v for r in found.collect()} == want and found.count() == len(want)


def test_one_row_per_feature_row_and_later_matches_change_nothing(spark, tiny):
    raw = one_delivery_each(read_raw(spark, tiny))
    keys = ["player_name", "season", "gameweek"]
    before = next_opponent.next_opponent_strength(raw).toPandas()
    features = feature_table_by_gameweek(stage_gameweeks(raw)).select(*keys).toPandas()
    assert sorted(map(tuple, before[keys].values)) == sorted(map(tuple, features.values))
    assert before.next_opponent.notna().any() and before.points_allowed_to_position.notna().any()
    later = F.col("GW") >= 20
    changed = raw.withColumns({c: F.when(later, F.col(c) + 5).otherwise(F.col(c)) for c in ("total_points", "goals_scored", "goals_conceded")})
    after = next_opponent.next_opponent_strength(changed).toPandas()
    until = lambda pdf: pdf[pdf.next_gameweek <= 20].reset_index(drop=True)
    assert_frames_match(until(after), until(before))
    with pytest.raises(AssertionError):
        assert_frames_match(after, before)


def test_directory_folds_spelling_but_not_accents(spark):
    rows = [  # invented players
        (1, 1, "José  Lima "), (1, 2, "José Lima"), (1, 3, "JOSÉ LIMA"), (2, 4, "josé lima"), (3, 5, "Jose Lima"), (4, 6, None), (1, 1, "José  Lima "),
    ]
    raw = spark.createDataFrame([("L", "s", *r) for r in rows], "league string, season string, element long, fixture long, name string")
    found = {r.element: tuple(r)[3:] for r in players.player_directory(raw).collect()}
    assert found == {1: ("José Lima", 3, 1, 1), 2: ("josé lima", 1, 1, 1), 3: ("Jose Lima", 1, 0, 1), 4: (None, 0, 0, 0)}


def test_availability_hand_worked(spark):
    day = lambda d: f"2024-01-{d:02d}T12:00:00Z"
    rows = [(1, day(1), 90, 50, 10), (2, day(4), 0, 0, None), (3, day(8), None, 52, 30), (4, day(8), 20, None, 25), (5, day(15), 60, 51, 25)]
    raw = spark.createDataFrame([(7, "s", *r) for r in rows], "element long, season string, fixture long, kickoff_time string, minutes long, value long, selected long")
    found = [tuple(r)[3:] for r in players.availability_trends(raw).orderBy("fixture").collect()]
    assert found == [
        (None, None, None, 1.0, 0), (None, None, 3.0, 0.5, 1), (2, 20, 7.0, pytest.approx(1 / 3), 2),
        (None, -5, 7.0, 0.25, 0), (-1, 0, 7.0, 0.4, 0),
    ]


def test_opponents_are_looked_up_without_repeating_the_histories(spark, tiny, capsys):
    next_opponent.next_opponent_strength(one_delivery_each(read_raw(spark, tiny))).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Window" not in plan
