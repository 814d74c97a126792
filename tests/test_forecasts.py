"""Forecasts, error segments, forest settings and exact ranks."""

import random

import numpy as np
import pytest

from pitchside.operators import ranks
from pitchside.operators.ranks import count_values, exact_quantiles, ranked_values
from pitchside.plans import model
from pitchside.plans.features import one_delivery_each


@pytest.fixture(scope="module")
def imputed(spark, tiny):
    return model.impute_medians(model.stored_training_rows(spark, tiny, ("position", "team_name")))


@pytest.fixture(scope="module")
def forest(imputed):
    return model.train_forest(imputed.drop("position", "team_name"), numTrees=5, maxDepth=4)


@pytest.mark.parametrize("at_once", [ranks.VALUES_AT_ONCE, 0])
def test_exact_ranks_and_quantiles(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranks, "VALUES_AT_ONCE", at_once)
    rng = random.Random(9)
    rows = [(g, rng.choice([None, round(rng.gauss(0, 9), 1), 7.0])) for g in "aab" for _ in range(700)] + [("one", 5.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts = count_values(df.repartition(4), ["g"], "v")
    values = {g: sorted(v for k, v in rows if k == g and v is not None) for g in {k for k, _ in rows}}
    for r in ranked_values(counts, ["g"], "v", slices=7).collect():
        assert (r.times, r.below) == (values[r.g].count(r.v), sum(v < r.v for v in values[r.g]))
    found = {r.g: r.quantiles for r in exact_quantiles(counts, ["g"], "v", [0.0, 0.25, 0.5, 0.95, 1.0], slices=7).collect()}
    assert set(found) == {"a", "b", "one"}
    for g, quantiles in found.items():
        assert quantiles == pytest.approx(np.quantile(values[g], [0.0, 0.25, 0.5, 0.95, 1.0]).tolist())
