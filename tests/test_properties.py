"""Properties: results do not depend on row order or partitioning, and features only look back."""

from pyspark.sql import functions as F

from pitchside.plans import features, staging
from pitchside.sources.tables import read_raw
from tests.conftest import assert_frames_match


def test_feature_table_independent_of_input_order_and_partitions(spark, odd):
    raw = read_raw(spark, odd)
    base = features.feature_table_by_appearance(staging.stage_gameweeks(raw)).toPandas()
    shuffled = raw.repartition(7).orderBy(F.rand(3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = features.feature_table_by_appearance(staging.stage_gameweeks(shuffled)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_frames_match(again, base)


def test_changing_a_later_gameweek_changes_no_earlier_feature(spark, tiny):
    raw = read_raw(spark, tiny)
    cutoff = 20
    changed = raw.withColumn(
        "total_points", F.when(F.col("GW") > cutoff, F.col("total_points") + 7).otherwise(F.col("total_points"))
    )
    # Form, team and cohort features of a gameweek use only that gameweek and earlier ones, so
    # they stay equal up to the cutoff; only labels may change.
    cols = ["player_name", "season", "gameweek", "player_id", "fixture_id", "avg_points_5gw", "season_avg_points",
            "team_form", "position_percentile", "consistency_score"]
    before = features.feature_table_by_appearance(staging.stage_gameweeks(raw)).filter(f"gameweek <= {cutoff}")
    after = features.feature_table_by_appearance(staging.stage_gameweeks(changed)).filter(f"gameweek <= {cutoff}")
    assert_frames_match(after.select(*cols).toPandas(), before.select(*cols).toPandas())
