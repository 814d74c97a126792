"""Training set, median imputation, season split, forest training and evaluation.

Rows stay on the executors throughout: imputation collects only one median
per column, metrics are two small aggregates per split (the second joined to
the first, which has one row per split), and the forest is MLlib's
distributed random forest.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.stats import APPROX_ACCURACY, quantiles
from pitchside.operators.ranks import count_values, exact_quantiles
from pitchside.plans.features import feature_table_by_appearance
from pitchside.plans.quality import load_summary
from pitchside.plans.staging import stage_gameweeks
from pitchside.schema import (
    BIG_HAUL_POINTS,
    LABEL,
    MODEL_FEATURES,
    MODEL_IDS,
    TEST_SEASONS,
    TRAIN_SEASONS,
    VALIDATION_SEASONS,
)
from pitchside.session import fresh_folder, storage_root
from pitchside.sources.tables import read_raw

# Forest settings: 200 trees, depth at most 10, at least 10 rows per leaf,
# every feature considered at each split, fixed seed.
FOREST_PARAMS = dict(
    numTrees=200,
    maxDepth=10,
    minInstancesPerNode=10,
    featureSubsetStrategy="all",
    seed=42,
    maxBins=64,
)
PREDICTION = "prediction"
EVALUATED_SPLITS = ["validation", "test"]


def training_set(feat: DataFrame, min_games: int = 5, extra: tuple[str, ...] = ()) -> DataFrame:
    """Ids, label, the 22 model inputs and ``extra`` columns of rows with a label, form and enough history."""
    return feat.filter(
        F.col(LABEL).isNotNull()
        & F.col("avg_points_5gw").isNotNull()
        & (F.col("games_played_to_date") >= min_games)
    ).select(*MODEL_IDS, LABEL, *MODEL_FEATURES, *extra)


def column_medians(
    df: DataFrame, cols: list[str], approximate: bool = False, fit_on: Column | None = None
) -> dict[str, float | None]:
    """The median of each column's non-null values; None without any.

    Only the medians, one number per column, reach the driver.
    """
    if not cols:
        return {}
    rows = df if fit_on is None else df.filter(fit_on)
    if approximate:
        medians = rows.agg(*[quantiles(F.col(c).cast("double"), [0.5], approximate=True)[0].alias(c) for c in cols]).first()
        return {c: medians[c] for c in cols}
    listed = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = count_values(rows.select(F.inline(listed)), ["column"], "value")
    found = {r["column"]: r["quantiles"][0] for r in exact_quantiles(counts, ["column"], "value", [0.5]).collect()}
    return {c: found.get(c) for c in cols}


def impute_medians(
    df: DataFrame, cols: list[str] = MODEL_FEATURES, approximate: bool = False, fit_on: Column | None = None
) -> DataFrame:
    """Fill NULLs of each column with its median; a column with no values stays NULL.

    By default the medians are taken over all rows; ``fit_on`` restricts them,
    for example to the training seasons.
    """
    holes = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    medians = column_medians(df, [c for c in cols if holes[c]], approximate=approximate, fit_on=fit_on)
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in medians and medians[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(medians[c]).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def split_of(season: str | Column) -> Column:
    """'train', 'validation' or 'test' by season; other seasons get NULL."""
    s = F.col(season) if isinstance(season, str) else season
    return (
        F.when(s.isin(*TRAIN_SEASONS), "train")
        .when(s.isin(*VALIDATION_SEASONS), "validation")
        .when(s.isin(*TEST_SEASONS), "test")
    )


def season_split(df: DataFrame) -> DataFrame:
    """Rows with their split; rows of other seasons are left out."""
    return df.withColumn("split", split_of("season")).filter(F.col("split").isNotNull())


def season_split_counts(df: DataFrame) -> DataFrame:
    """Rows per split that has rows."""
    return season_split(df).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def regression_metrics(
    pred: DataFrame, actual: str = LABEL, prediction: str = PREDICTION, quantile_approximate: bool = False
) -> DataFrame:
    """Per split: MAE, RMSE, R², means, population deviations, direction and big-haul recall.

    Direction compares each side with its own median; big-haul recall counts
    actual hauls whose prediction reaches the 95th percentile of predictions.
    """
    folder = fresh_folder(pred.sparkSession, "predictions")
    a, p = F.col("actual"), F.col("predicted")
    pred.select("split", F.col(actual).cast("double").alias("actual"), F.col(prediction).cast("double").alias("predicted")).write.parquet(folder)
    pred = pred.sparkSession.read.parquet(folder)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("value")) for side in ("actual", "predicted")])
    counts = count_values(pred.select("split", F.inline(sides)), ["split", "side"], "value")
    of = lambda side, k: F.max(F.when(F.col("side") == side, F.col("quantiles")[k]))
    centre = exact_quantiles(counts, ["split", "side"], "value", [0.5, 0.95]).groupBy("split").agg(
        of("actual", 0).alias("_median_a"), of("predicted", 0).alias("_median_p"), of("predicted", 1).alias("cutoff")
    ).join(F.broadcast(pred.groupBy("split").agg(
        F.avg(a).alias("_mean_a"), F.percentile_approx(p, 0.95, APPROX_ACCURACY).alias("_approximate")
    )), "split")
    if quantile_approximate:
        centre = centre.withColumn("cutoff", F.col("_approximate"))
    # One row per split, so broadcasting it is always safe.
    joined = pred.join(F.broadcast(centre), on="split")
    err = a - p
    stats = joined.groupBy("split").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.sum((a - F.col("_mean_a")) * (a - F.col("_mean_a"))).alias("_sst"),
        F.avg(a).alias("actual_mean"),
        F.avg(p).alias("pred_mean"),
        F.stddev_pop(a).alias("actual_std"),
        F.stddev_pop(p).alias("pred_std"),
        F.avg(((a > F.col("_median_a")) == (p > F.col("_median_p"))).cast("double")).alias("directional_accuracy"),
        F.first("cutoff").alias("cutoff"),
        F.count_if((a >= BIG_HAUL_POINTS) & (p >= F.col("cutoff"))).alias("_hits"),
        F.count_if(a >= BIG_HAUL_POINTS).alias("_hauls"),
    )
    return stats.select(
        "split", "mae", "rmse",
        (1.0 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        "actual_mean", "pred_mean", "actual_std", "pred_std", "directional_accuracy", "cutoff",
        (F.col("_hits") / F.greatest(F.col("_hauls"), F.lit(1))).alias("big_haul_recall"),
    )


def evaluation_rows(train_rows: DataFrame) -> DataFrame:
    return season_split(train_rows).filter(F.col("split").isin(*EVALUATED_SPLITS))


def form_baseline_metrics(imputed: DataFrame, approximate: bool = False) -> DataFrame:
    """Metrics of the 5-game form mean used as the prediction."""
    rows = evaluation_rows(imputed).withColumn(PREDICTION, F.col("avg_points_5gw"))
    return regression_metrics(rows, quantile_approximate=approximate)


def deterministic_order(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by the ids and sort within partitions.

    The forest's bootstrap draws rows per partition, so a fixed partitioning
    and row order makes training reproducible from run to run.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *MODEL_IDS).sortWithinPartitions(*df.columns)


def _megabytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(float(text) / (1024 * 1024))


def split_memory_mb(spark: SparkSession) -> int:
    """Memory for a tree level's split statistics per task: a quarter of the heap per core, 32 to 256 MB.

    More memory lets one pass over the rows grow more nodes; too much per
    task exhausts the heap when every core trains at once.
    """
    conf = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    heap = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    cores = spark.sparkContext.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    return max(32, min(256, _megabytes(heap) // max(cores, 1) // 4))


def forest_pipeline(features: list[str] = MODEL_FEATURES, **params) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(labelCol=LABEL, featuresCol="features", predictionCol=PREDICTION,
                                   **{**FOREST_PARAMS, **params})
    return Pipeline(stages=[assembler, forest])


def train_forest(imputed: DataFrame, **params) -> PipelineModel:
    """Fit the forest on the training seasons only; validation rows are never used to tune."""
    spark = imputed.sparkSession
    train = season_split(imputed).filter(F.col("split") == "train").drop("split")
    # One partition per task slot: every pass over the rows shuffles split
    # statistics once per partition, so more partitions than slots only add work.
    slots = spark.sparkContext.defaultParallelism
    train = deterministic_order(train.withColumn(LABEL, F.col(LABEL).cast("double")), partitions=slots)
    params = {"maxMemoryInMB": split_memory_mb(spark), **params}
    return forest_pipeline(**params).fit(train)


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list stored with a fitted pipeline."""
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, imputed: DataFrame) -> DataFrame:
    """Predictions for the validation and test rows."""
    return model.transform(evaluation_rows(imputed)).select(
        *MODEL_IDS, "split", F.col(LABEL), F.col(PREDICTION).alias("prediction")
    )


def feature_importance(model: PipelineModel) -> DataFrame:
    """Normalised impurity importance per feature, sorted descending then by name."""
    spark = SparkSession.getActiveSession()
    names = model_features(model)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(w) for w in weights])), "feature string, importance double")
    return df.orderBy(F.desc("importance"), F.asc("feature"))


def top_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most important features with ranks 1..k (ties by name)."""
    top = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")


def save_model(model: PipelineModel, path: str) -> None:
    """Overwrite the saved pipeline; its assembler keeps the ordered feature list."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    meta = spark.createDataFrame([(json.dumps(model_features(model)),)], "features string")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}-features")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def write_importance_csv(importance: DataFrame, path: str) -> None:
    """Importances as one CSV file with a header line ``feature,importance``."""
    importance.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# ---- jobs over the raw table ----------------------------------------------------------


def training_rows(spark: SparkSession, tables: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return training_set(feature_table_by_appearance(stage_gameweeks(read_raw(spark, tables))), extra=extra)


def stored_training_rows(spark: SparkSession, tables: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Training rows written once as a Parquet table in the shared storage folder.

    Imputation reads the rows once for the medians and again to fill them,
    and metrics or training read them again; storing them computes the
    feature pipeline once, cuts the lineage and survives the loss of an executor.
    """
    path = fresh_folder(spark, "training_rows")
    training_rows(spark, tables, extra).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_path(spark: SparkSession, imputed: DataFrame) -> str:
    """Where the forest for exactly these training rows and the current settings is kept."""
    row = F.xxhash64(*imputed.columns)
    rows, low, high = imputed.agg(F.count(F.lit(1)), F.sum(row % 1_000_000_007), F.sum(F.hash(*imputed.columns))).first()
    tag = hashlib.sha1(f"{rows} {low} {high} {sorted(FOREST_PARAMS.items())}".encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/models/next_points_forest-{tag}"


def fitted_forest(
    spark: SparkSession, tables: str, refit: bool = False, extra: tuple[str, ...] = ()
) -> tuple[PipelineModel, DataFrame]:
    """The stored forest for ``tables`` (trained and saved when absent) and the imputed rows with ``extra`` columns."""
    imputed = impute_medians(stored_training_rows(spark, tables, extra))
    path = model_path(spark, imputed.drop(*extra))
    if not refit:
        try:
            return load_model(path), imputed
        except AnalysisException:  # not trained yet
            pass
    model = train_forest(imputed.drop(*extra))
    save_model(model, path)
    write_importance_csv(feature_importance(model), f"{path}-importance")
    return model, imputed


def run_training_set(spark: SparkSession, tables: str) -> DataFrame:
    return training_rows(spark, tables)


def run_impute_medians(spark: SparkSession, tables: str) -> DataFrame:
    return impute_medians(stored_training_rows(spark, tables))


def run_approx_median_impute(spark: SparkSession, tables: str) -> DataFrame:
    imputed = impute_medians(stored_training_rows(spark, tables), approximate=True)
    return imputed.select(*MODEL_IDS, LABEL, "avg_points_5gw", "consistency_score", "player_value")


def run_season_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    return season_split_counts(training_rows(spark, tables))


def run_form_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return form_baseline_metrics(impute_medians(stored_training_rows(spark, tables)))


def run_approx_big_haul_recall(spark: SparkSession, tables: str) -> DataFrame:
    metrics = form_baseline_metrics(impute_medians(stored_training_rows(spark, tables)), approximate=True)
    return metrics.select("split", "cutoff", "big_haul_recall")


def run_training_summary(spark: SparkSession, tables: str) -> DataFrame:
    return load_summary(training_rows(spark, tables), player="player_name", gameweek="gameweek")


def run_train_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save the model with its feature list and importances, report quality."""
    model, imputed = fitted_forest(spark, tables, refit=True)
    return regression_metrics(model.transform(evaluation_rows(imputed)))


def run_score_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    model, imputed = fitted_forest(spark, tables)
    return score(model, imputed)


def run_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    model, _ = fitted_forest(spark, tables)
    return feature_importance(model)


def run_top_features(spark: SparkSession, tables: str) -> DataFrame:
    model, _ = fitted_forest(spark, tables)
    return top_features(feature_importance(model))


def run_save_and_reload_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score the test rows before saving and after reloading the model in a new session."""
    model, imputed = fitted_forest(spark, tables)
    test = season_split(imputed).filter(F.col("split") == "test")
    path = fresh_folder(spark, "models")
    save_model(model, path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    if model_features(reloaded) != MODEL_FEATURES:
        raise ValueError("reloaded model lost its feature order")
    before = model.transform(test).withColumnRenamed(PREDICTION, "prediction_before").drop("features")
    both = reloaded.transform(before).withColumnRenamed(PREDICTION, "prediction_after")
    return both.select(*MODEL_IDS, "prediction_before", "prediction_after")
