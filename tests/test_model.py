"""Training rows, imputation, split counts, metrics and the forest."""

import math

import pytest
from pyspark.sql import functions as F

from pitchside.plans import model
from pitchside.schema import LABEL, MODEL_FEATURES, MODEL_IDS

JOBS = {
    "training_set": model.run_training_set,
    "impute_medians": model.run_impute_medians,
    "season_split_counts": model.run_season_split_counts,
    "training_summary": model.run_training_summary,
    "form_baseline_metrics": model.run_form_baseline_metrics,
}


def test_metrics_hand_worked(spark):
    rows = [("test", 0, 1.0), ("test", 2, 5.0), ("test", 10, 3.0), ("test", 12, 7.0)]
    df = spark.createDataFrame(rows, "split string, next_gw_points long, prediction double")
    r = model.regression_metrics(df).first().asDict()
    assert r["mae"] == pytest.approx(4.0)
    assert r["rmse"] == pytest.approx(math.sqrt(21))
    assert r["r2"] == pytest.approx(5 / 26)
    assert r["directional_accuracy"] == pytest.approx(0.5)
    assert r["cutoff"] == pytest.approx(6.7)
    assert r["big_haul_recall"] == pytest.approx(0.5)


def test_recall_without_big_hauls_is_zero(spark):
    df = spark.createDataFrame([("test", 1, 1.0), ("test", 3, 9.0)], "split string, next_gw_points long, prediction double")
    assert model.regression_metrics(df).first()["big_haul_recall"] == 0.0


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (6.0,), (10.0,), (None,)], "x double")
    out = sorted(r[0] for r in model.impute_medians(df, ["x"]).collect())
    assert out == [1.0, 2.0, 4.0, 6.0, 10.0]


def test_median_fill_leaves_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r[0] for r in model.impute_medians(df, ["x"]).collect()] == [None, None]


@pytest.mark.parametrize("approximate", [False, True])
def test_median_fill_of_complete_rows_changes_nothing(spark, approximate):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    assert sorted(r[0] for r in model.impute_medians(df, ["x"], approximate=approximate).collect()) == [1.0, 3.0]


def test_approx_median_job_keeps_every_row(spark, small):
    columns = [*MODEL_IDS, LABEL, "avg_points_5gw", "consistency_score", "player_value"]
    rows = model.training_rows(spark, small).select(*columns)
    filled = model.run_approx_median_impute(spark, small)
    assert filled.columns == columns
    # These rows have no gaps.
    assert filled.count() == rows.count() and filled.exceptAll(rows).isEmpty()


def test_approx_median_impute_within_rank_tolerance(spark, tiny):
    rows = model.training_rows(spark, tiny)
    approx = model.column_medians(rows, MODEL_FEATURES, approximate=True)
    for c in MODEL_FEATURES:
        values = sorted(r[0] for r in rows.select(F.col(c).cast("double")).dropna().collect())
        n = len(values)
        target = 0.5 * (n - 1) + 1
        ranks = [i + 1 for i, v in enumerate(values) if v == approx[c]]
        assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), c


def test_forest_finds_planted_signal_and_reloads(spark, tmp_path):
    # Made-up rows: the label is driven by one feature, the rest are noise or constant.
    import random

    rng = random.Random(7)
    rows = []
    for i in range(600):
        season = ["2020-21", "2021-22", "2022-23", "2023-24", "2024-25"][i % 5]
        x = rng.random() * 10
        feats = {c: rng.random() for c in MODEL_FEATURES}
        feats["season_avg_points"] = x
        feats["was_benched"] = 0.0
        rows.append((f"p{i}", season, i % 38 + 1, float(round(2 * x)), *[float(feats[c]) for c in MODEL_FEATURES]))
    schema = "player_name string, season string, gameweek long, next_gw_points double, " + ", ".join(
        f"{c} double" for c in MODEL_FEATURES
    )
    df = spark.createDataFrame(rows, schema)
    fitted = model.train_forest(df, numTrees=20)
    imp = {r["feature"]: r["importance"] for r in model.feature_importance(fitted).collect()}
    assert max(imp, key=imp.get) == "season_avg_points"
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-6)
    assert imp["was_benched"] == 0.0
    scored = model.score(fitted, df).collect()
    train_labels = [r[3] for r in rows if r[1] in ("2020-21", "2021-22", "2022-23")]
    assert all(min(train_labels) <= r["prediction"] <= max(train_labels) for r in scored)
    path = str(tmp_path / "forest")
    model.save_model(fitted, path)
    again = model.load_model(path)
    assert model.model_features(again) == MODEL_FEATURES
    a = [r["prediction"] for r in model.score(fitted, df).orderBy("player_name").collect()]
    b = [r["prediction"] for r in model.score(again, df).orderBy("player_name").collect()]
    assert a == b
