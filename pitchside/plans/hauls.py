"""How likely a player's next appearance brings a big haul."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.ranks import count_values, exact_quantiles
from pitchside.plans.model import evaluation_rows, impute_medians, save_model, season_split, stored_training_rows
from pitchside.schema import BIG_HAUL_POINTS, LABEL, MODEL_FEATURES, MODEL_IDS
from pitchside.session import fresh_folder

# Share of rows that are flagged: those with the highest probabilities.
FLAGGED_ABOVE = 0.95


def haul_inputs(imputed: DataFrame) -> DataFrame:
    """Rows with no empty inputs; a column without any value counts as 0 throughout."""
    return imputed.fillna(0, subset=MODEL_FEATURES)


def fit_haul_model(imputed: DataFrame) -> PipelineModel:
    """A logistic regression of big hauls, learned from the training seasons only.

    Its probabilities average to the share of big hauls in those seasons, so
    they can be used as such, and each pass sends only sums to the driver.
    """
    train = season_split(haul_inputs(imputed)).filter("split = 'train'")
    train = train.withColumn("haul", (F.col(LABEL) >= BIG_HAUL_POINTS).cast("double"))
    regression = LogisticRegression(labelCol="haul", regParam=0.001, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), regression]).fit(train)


def haul_probabilities(model: PipelineModel, imputed: DataFrame) -> DataFrame:
    """Later rows with their probability of a big haul; those from the split's 95th percentile on are flagged."""
    spark = imputed.sparkSession
    scored = model.transform(evaluation_rows(haul_inputs(imputed))).select(
        *MODEL_IDS, "split", LABEL, vector_to_array("probability")[1].alias("chance")
    )
    folder = fresh_folder(spark, "haul_chances")
    scored.write.parquet(folder)
    scored = spark.read.parquet(folder)
    cutoffs = exact_quantiles(count_values(scored, ["split"], "chance"), ["split"], "chance", [FLAGGED_ABOVE])
    # One row per split.
    cutoffs = F.broadcast(cutoffs.select("split", F.col("quantiles")[0].alias("cutoff")))
    return scored.join(cutoffs, "split").select(
        *MODEL_IDS, "split", LABEL, F.col("chance").alias("probability"), (F.col("chance") >= F.col("cutoff")).alias("flagged")
    )


def haul_recall(scored: DataFrame) -> DataFrame:
    """Per split: the number of big hauls and the share of them that is flagged, NULL without any."""
    haul = F.col(LABEL) >= BIG_HAUL_POINTS
    return scored.groupBy("split").agg(
        F.count_if(haul).alias("big_hauls"), F.try_divide(F.count_if(haul & F.col("flagged")), F.count_if(haul)).alias("recall")
    )


def run_big_haul_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the model, report the recall of each split beside it and return the scored rows."""
    imputed = impute_medians(stored_training_rows(spark, tables))
    model = fit_haul_model(imputed)
    path = fresh_folder(spark, "models")
    save_model(model, path)
    scored = haul_probabilities(model, imputed)
    haul_recall(scored).coalesce(1).write.json(f"{path}-recall")
    return scored
