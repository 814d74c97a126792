"""Tasks get no larger as tables grow, and results stay the same."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pitchside.operators import joins
from pitchside.plans import features, form, profiling
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.sources.tables import read_raw
from tests.conftest import assert_frames_match

ROWS = 50


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_gameweek_features_are_dealt_out_by_rows(spark, tiny, monkeypatch, no_broadcast):
    raw = read_raw(spark, tiny)
    table = lambda: features.feature_table_by_gameweek(stage_gameweeks(features.one_delivery_each(raw)))
    whole = table().toPandas()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS)
    apps = appearances(stage_gameweeks(features.one_delivery_each(raw)))
    assert features.one_delivery_each(raw).rdd.getNumPartitions() == math.ceil(raw.count() / ROWS)
    assert form.with_form(apps).rdd.getNumPartitions() == math.ceil(apps.count() / ROWS)
    dealt = table()
    assert dealt.rdd.getNumPartitions() == math.ceil(apps.count() / ROWS)
    assert_frames_match(dealt.toPandas(), whole)


def test_sampled_rows_carry_only_what_correlations_need(spark, tiny, monkeypatch):
    seen = []
    monkeypatch.setattr(profiling, "target_correlations", lambda sample: seen.extend(sample.columns) or sample)
    feat = features.feature_table_by_appearance(stage_gameweeks(read_raw(spark, tiny)))
    sample = profiling.sampled_target_correlations(feat, cap=20)
    assert "player_name" not in seen
    rows = feat.filter(F.col("avg_points_5gw").isNotNull())
    first = rows.orderBy(F.xxhash64(F.lit(42), *[F.col(c) for c in feat.columns])).limit(20)
    assert_frames_match(sample.drop("_place").toPandas(), first.select(*sample.drop("_place").columns).toPandas())
