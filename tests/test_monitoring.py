"""Drift of the model's inputs and the chance of big hauls."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.plans import drift, hauls, model
from pitchside.schema import LABEL


def test_drift_of_small_distributions(spark):
    rows = [("2020-21", 1, v) for v in (1.0, 2.0)] + [("2021-22", 1, v) for v in (3.0, 4.0, None)]
    rows += [("2023-24", 1, 3.0), ("2023-24", 1, 3.0), ("2024-25", 1, 9.0), ("2024-25", 1, None), ("2024-25", 2, 1.0), ("2023-24", 3, None)]
    found = drift.feature_drift(spark.createDataFrame(rows, "season string, gameweek long, x double"), ("x",)).collect()
    assert {(r.season, r.gameweek): tuple(r)[3:] for r in found} == {
        ("2023-24", 1): (2, 4, 3.0, 2.5, 0.5),
        ("2024-25", 1): (1, 4, 9.0, 2.5, 1.0),
        ("2024-25", 2): (1, 0, 1.0, None, None),
        ("2023-24", 3): (0, 0, None, None, None),
    }


def test_drift_against_comparing_all_shares(spark, tiny):
    rows = model.training_rows(spark, tiny)
    found = drift.feature_drift(rows).toPandas().set_index(drift.GROUP)
    pdf = model.season_split(rows).toPandas()
    later = pdf[pdf.split != "train"].groupby(["season", "gameweek"])
    assert len(found) == 23 * later.ngroups
    for (season, gameweek), part in later:
        base = pdf[(pdf.split == "train") & (pdf.gameweek == gameweek)]
        for column in ("avg_points_5gw", "points_per_90", "is_home", LABEL):
            a, b = (np.sort(side[column].dropna().astype(float).round(9)) for side in (part, base))
            row = found.loc[season, gameweek, column]
            assert (row["rows"], row.base_rows) == (len(a), len(b))
            if len(a) and len(b):
                at = np.concatenate([a, b])
                gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
                assert (row.drift, row["mean"], row.base_mean) == pytest.approx((gap, a.mean(), b.mean()))


def test_chances_of_big_hauls(spark, small):
    imputed = model.impute_medians(model.stored_training_rows(spark, small))
    fitted = hauls.fit_haul_model(imputed)
    scored = hauls.haul_probabilities(fitted, imputed)
    pdf = scored.toPandas()
    assert len(pdf) == model.evaluation_rows(imputed).count() and pdf.probability.between(0, 1).all()
    share = imputed.filter("season < '2023'").agg(F.avg((F.col(LABEL) >= 10).cast("int"))).first()[0]
    recall = {r.split: (r.big_hauls, r.recall) for r in hauls.haul_recall(scored).collect()}
    for split, part in pdf.groupby("split"):
        haul = part[LABEL] >= 10
        assert ((part.probability - haul) ** 2).mean() <= 1.05 * ((share - haul) ** 2).mean()
        assert (part.flagged == (part.probability >= np.quantile(part.probability, 0.95))).all()
        assert recall[split] == (haul.sum(), pytest.approx((haul & part.flagged).sum() / haul.sum()))


def test_later_labels_have_no_part_in_the_chances(spark, tiny):
    imputed = model.impute_medians(model.stored_training_rows(spark, tiny))
    changed = imputed.withColumn(LABEL, F.when(F.col("season") >= "2023", 12).otherwise(F.col(LABEL)))
    before, after = (hauls.fit_haul_model(rows).stages[-1].coefficients.toArray() for rows in (imputed, changed))
    assert before == pytest.approx(after)
