"""Long player histories are computed in slices, with the same results."""

import pytest
from pyspark.sql import functions as F

from pitchside.plans import form
from pitchside.plans.staging import appearances, stage_gameweeks
from pitchside.sources.tables import read_raw
from tests.conftest import assert_frames_match


@pytest.mark.parametrize("rows", [1, 7, 60])
def test_sliced_histories_equal_whole_ones(spark, tiny, monkeypatch, rows):
    apps = appearances(stage_gameweeks(read_raw(spark, tiny)))
    # Most players get the same name.
    apps = apps.withColumn("player_name", F.when(F.col("player_id") % 4 > 0, "Common Name").otherwise(F.col("player_name"))).drop("transfers_balance")
    assert form.history_slices(apps) is None
    whole = form.with_form(apps, label=True, ahead=("gameweek", "home_away"))
    monkeypatch.setattr(form, "HISTORY_ROWS", rows)
    slices = form.history_slices(apps)
    sizes = apps.join(slices, [*form.PLAYER_KEYS, "gameweek"]).groupBy(*form.PLAYER_KEYS, "_slice")
    # A slice holds the wanted rows and at most the gameweek in which it reaches them.
    largest = apps.groupBy(*form.PLAYER_KEYS, "gameweek").count().agg(F.max("count")).first()[0]
    assert sizes.count().agg(F.max("count")).first()[0] < rows + largest
    sliced = form.with_form(apps, label=True, ahead=("gameweek", "home_away"))
    flat = lambda df: df.withColumn("next_appearance", F.col("next_appearance").cast("string"))
    assert_frames_match(flat(sliced).toPandas(), flat(whole).toPandas())
