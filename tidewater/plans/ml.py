"""Fare regression: features, training, batch scoring, error metrics, validation and monitoring.

Training uses ``pyspark.ml``'s distributed gradient-boosted trees (no driver-side library), the
train/test split is a hash of each row's own values (stable across reruns and partitionings),
and every metric is a plain aggregation, so monitoring tables scale with the inference log.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.sources.tables import read_table

FEATURES = ["trip_distance", "pickup_zip", "dropoff_zip"]
LABEL = "fare_amount"
TRIP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
                "pickup_zip", "dropoff_zip"]


def hash_split(cols: list[Column], test_buckets: int = 1, buckets: int = 4) -> Column:
    """'test' for about ``test_buckets/buckets`` of rows, decided by a hash of the row's values."""
    return F.when(F.pmod(F.xxhash64(*cols), F.lit(buckets)) < test_buckets, F.lit("test")).otherwise(F.lit("train"))


def build_training_features(trips: DataFrame) -> DataFrame:
    """Labelled trips without timestamp columns, with a stable train/test split."""
    labelled = trips.filter(F.col(LABEL).isNotNull())
    split = hash_split([F.col(c) for c in TRIP_COLUMNS])
    ts_cols = [f.name for f in trips.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]
    return labelled.withColumn("split", split).drop(*ts_cols).select(*FEATURES, LABEL, "split")


def _feature_frame(df: DataFrame) -> DataFrame:
    """Null features become -1 so every row (also one with missing values) can be scored."""
    return df.withColumns({f"_f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in FEATURES})


def gbt_pipeline(max_iter: int = 100, max_depth: int = 5, seed: int = 7) -> Pipeline:
    """Boosted regression trees: ``max_depth`` 5 gives at most 32 leaves per tree."""
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol=LABEL, predictionCol="prediction", maxIter=max_iter,
                       maxDepth=max_depth, lossType="squared", seed=seed, maxBins=64)
    return Pipeline(stages=[assembler, gbt])


def rmse(df: DataFrame, pred: Column) -> float | None:
    return df.agg(F.sqrt(F.avg(F.pow(pred - F.col(LABEL), 2)))).first()[0]


def latest_model_version(spark: SparkSession, model_dir: str) -> str | None:
    """Highest numeric version under ``model_dir`` whose save finished, or None.

    A pipeline model is complete once every stage folder holds its finished metadata, so a
    version whose save was interrupted is never picked for scoring.
    """
    from tidewater.streaming.core import list_dirs, path_exists

    def complete(v: str) -> bool:
        stages = os.path.join(model_dir, v, "stages")
        names = list_dirs(spark, stages)
        return len(names) == len(gbt_pipeline().getStages()) and all(
            path_exists(spark, os.path.join(stages, n, "metadata", "_SUCCESS")) for n in names)

    versions = [v for v in list_dirs(spark, model_dir) if v.isdigit() and complete(v)]
    return max(versions, key=int) if versions else None


def next_model_version(spark: SparkSession, model_dir: str) -> str:
    """One above the highest numeric version folder under ``model_dir`` (finished or not)."""
    from tidewater.streaming.core import list_dirs
    taken = [int(v) for v in list_dirs(spark, model_dir) if v.isdigit()]
    return str(max(taken, default=0) + 1)


def train_fare_model(features: DataFrame, model_dir: str, version: str | None = None, max_iter: int = 100,
                     max_depth: int = 5) -> DataFrame:
    """Train on the train split, evaluate on the test split, save the model under ``model_dir/version``.

    Without a version the model is saved as the next free version number.
    """
    spark = features.sparkSession
    version = version or next_model_version(spark, model_dir)
    train = _feature_frame(features.filter(F.col("split") == "train"))
    test = _feature_frame(features.filter(F.col("split") == "test"))
    model = gbt_pipeline(max_iter, max_depth).fit(train)
    path = os.path.join(model_dir, version)
    model.write().overwrite().save(path)
    scored = model.transform(test)
    counts = features.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    test_rmse = rmse(scored, F.col("prediction"))
    model_id = f"fare_gbt/{version}"
    return spark.createDataFrame([(model_id, n.get("train", 0), n.get("test", 0), test_rmse, path)],
                                 "model_id string, n_train bigint, n_test bigint, test_rmse double, model_path string")


def score_batch(table: DataFrame, model: PipelineModel, model_id: str, ts) -> DataFrame:
    """All input rows unchanged plus prediction, model id and scoring time."""
    cols = table.columns
    scored = model.transform(_feature_frame(table))
    return scored.select(*cols, F.col("prediction").cast("double").alias("prediction"),
                         F.lit(model_id).alias("model_id"), F.lit(ts).cast("timestamp").alias("timestamp"))


# ---- monitoring ------------------------------------------------------------------------------

METRICS = ["max_error", "mean_squared_error", "root_mean_squared_error", "mean_absolute_error",
           "squared_diff_plus_one"]


def regression_aggs(pred: Column, label: Column) -> list[Column]:
    err = pred - label
    return [F.count(F.lit(1)).alias("n"),
            F.max(F.abs(err)).alias("max_error"),
            F.avg(F.pow(err, 2)).alias("mean_squared_error"),
            F.sqrt(F.avg(F.pow(err, 2))).alias("root_mean_squared_error"),
            F.avg(F.abs(err)).alias("mean_absolute_error"),
            F.sum(F.pow(err + 1, 2)).alias("squared_diff_plus_one")]


def build_regression_metrics(log: DataFrame) -> DataFrame:
    labelled = log.filter(F.col("prediction").isNotNull() & F.col(LABEL).isNotNull())
    return labelled.groupBy("model_id").agg(*regression_aggs(F.col("prediction"), F.col(LABEL)))


def build_model_validation(metrics: DataFrame, candidate: str, thresholds: dict[str, float] | None = None,
                           baseline: str | None = None, min_absolute_change: float | None = None,
                           min_relative_change: float | None = None) -> DataFrame:
    """One row per threshold rule for the candidate; a null metric fails.

    With a baseline, a rule also needs the candidate to be lower than the baseline by at least
    the given absolute and relative amounts.
    """
    thresholds = thresholds or {"max_error": 500.0, "mean_squared_error": 500.0}
    spark = metrics.sparkSession
    rules = spark.createDataFrame([(k, float(v)) for k, v in thresholds.items()], "metric string, threshold double")
    long = _metrics_long(metrics.filter(F.col("model_id") == candidate)).withColumnRenamed("v", "value")
    j = rules.join(long, "metric", "left")
    passed = F.coalesce(F.col("value") <= F.col("threshold"), F.lit(False))
    if baseline is not None:
        base = _metrics_long(metrics.filter(F.col("model_id") == baseline)).withColumnRenamed("v", "baseline_value")
        j = j.join(base, "metric", "left")
        if min_absolute_change is not None:
            passed = passed & F.coalesce(F.col("baseline_value") - F.col("value") >= min_absolute_change, F.lit(False))
        if min_relative_change is not None:
            passed = passed & F.coalesce(
                F.try_divide(F.col("baseline_value") - F.col("value"), F.abs(F.col("baseline_value")))
                >= min_relative_change, F.lit(False))
    return j.select("metric", "value", "threshold", passed.alias("passed"))


def _metrics_long(metrics: DataFrame) -> DataFrame:
    return metrics.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                              for m in METRICS])).alias("x")).select("x.*")


def build_model_compare(metrics: DataFrame, candidate: str, baseline: str) -> DataFrame:
    c = _metrics_long(metrics.filter(F.col("model_id") == candidate)).withColumnRenamed("v", "candidate_value")
    b = _metrics_long(metrics.filter(F.col("model_id") == baseline)).withColumnRenamed("v", "baseline_value")
    order = metrics.sparkSession.createDataFrame([(m, i) for i, m in enumerate(METRICS)], "metric string, o int")
    j = order.join(c, "metric", "left").join(b, "metric", "left").orderBy("o")
    abs_change = F.col("candidate_value") - F.col("baseline_value")
    return j.select("metric", "candidate_value", "baseline_value", abs_change.alias("abs_change"),
                    F.try_divide(abs_change, F.when(F.col("baseline_value") != 0, F.col("baseline_value")))
                    .alias("rel_change"))


def build_profile_metrics(log: DataFrame) -> DataFrame:
    """Per one-day window and model, plus an all-models row ('*'): counts and error metrics."""
    labelled = F.col("prediction").isNotNull() & F.col(LABEL).isNotNull()
    err = F.when(labelled, F.col("prediction") - F.col(LABEL))
    w = log.withColumn("w", F.window("timestamp", "1 day"))
    g = w.groupingSets([["w", "model_id"], ["w"]], "w", "model_id").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(labelled).alias("labelled"),
        F.sqrt(F.avg(F.pow(err, 2))).alias("root_mean_squared_error"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.grouping("model_id").alias("_all"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.when(F.col("_all") == 1, F.lit("*")).otherwise(F.col("model_id")).alias("model_id"),
                    F.lit(":table").alias("column_name"), F.lit(None).cast("string").alias("slice_key"),
                    F.lit("INPUT").alias("log_type"), "count", "labelled", "root_mean_squared_error",
                    "mean_absolute_error")


def build_metric_violation(profile: DataFrame, metric: str = "root_mean_squared_error", threshold: float = 100.0,
                           n: int = 5, k: int = 2) -> DataFrame:
    """Retrain signal per model: >= k of the n newest windows above threshold and the newest above."""
    p = profile.filter((F.col("column_name") == ":table") & F.col("slice_key").isNull()
                       & (F.col("log_type") == "INPUT") & (F.col("model_id") != "*"))
    w = Window.partitionBy("model_id").orderBy(F.col("window_start").desc())
    p = p.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    above = F.coalesce(F.col(metric) > threshold, F.lit(False))
    g = p.groupBy("model_id").agg(F.count_if(above).alias("violations"),
                                  F.max(F.when((F.col("_rn") == 1) & above, 1).otherwise(0)).alias("newest"))
    return g.select("model_id", "violations",
                    F.when((F.col("violations") >= k) & (F.col("newest") == 1), 1).otherwise(0).alias("query_result"))


# ---- jobs ------------------------------------------------------------------------------------

def training_features(spark, root):
    return build_training_features(read_table(spark, root, "taxi_trips"))


def model_registry(spark: SparkSession) -> str:
    """The shared folder of saved fare-model versions (under ``spark.checkpoint.dir``)."""
    from tidewater.session import work_dir
    return work_dir(spark, "models", "fare_gbt", unique=False)


def fare_model_training(spark, root, model_dir: str | None = None, version: str | None = None):
    """Train the fare model on ``root``'s trips and save it as a new version for batch scoring."""
    return train_fare_model(training_features(spark, root), model_dir or model_registry(spark),
                            version).drop("model_path")


def batch_scoring(spark, root, model_path: str | None = None, model_id: str | None = None, ts=None,
                  output: str | None = None):
    """Score taxi_trips with a saved model and overwrite the predictions.

    Without a model path the latest saved version of the fare model is used; a model is
    trained first only when no version has been saved yet.
    """
    from tidewater.session import work_dir
    if model_path is None:
        registry = model_registry(spark)
        version = latest_model_version(spark, registry)
        if version is None:
            info = train_fare_model(training_features(spark, root), registry).first()
            model_path, model_id = info["model_path"], model_id or info["model_id"]
        else:
            model_path, model_id = os.path.join(registry, version), model_id or f"fare_gbt/{version}"
    model = PipelineModel.load(model_path)
    ts = ts or "2027-01-01 00:00:00"
    scored = score_batch(read_table(spark, root, "taxi_trips"), model, model_id or "fare_gbt", ts)
    output = output or work_dir(spark, "predictions")
    scored.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def _metrics(spark, root):
    return build_regression_metrics(read_table(spark, root, "inference_log"))


def _models_by_rows(spark, root) -> list[str]:
    rows = (read_table(spark, root, "inference_log").groupBy("model_id").count()
            .orderBy(F.desc("count"), "model_id").collect())
    return [r["model_id"] for r in rows]


def regression_metrics(spark, root):
    return _metrics(spark, root)


def model_validation(spark, root, candidate: str | None = None):
    candidate = candidate or _models_by_rows(spark, root)[0]
    return build_model_validation(_metrics(spark, root), candidate)


def model_compare(spark, root, candidate: str | None = None, baseline: str | None = None):
    models = _models_by_rows(spark, root)
    candidate = candidate or models[0]
    baseline = baseline or (models[1] if len(models) > 1 else models[0])
    return build_model_compare(_metrics(spark, root), candidate, baseline)


def profile_metrics(spark, root):
    return build_profile_metrics(read_table(spark, root, "inference_log"))


def metric_violation_check(spark, root, metric="root_mean_squared_error", threshold=100.0, n=5, k=2):
    return build_metric_violation(profile_metrics(spark, root), metric, threshold, n, k)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

REGRESSION_METRICS_SQL = """
SELECT model_id, count(*) AS n, max(abs(prediction - fare_amount)) AS max_error,
       avg(power(prediction - fare_amount, 2)) AS mean_squared_error,
       sqrt(avg(power(prediction - fare_amount, 2))) AS root_mean_squared_error,
       avg(abs(prediction - fare_amount)) AS mean_absolute_error,
       sum(power(prediction - fare_amount + 1, 2)) AS squared_diff_plus_one
FROM inference_log WHERE prediction IS NOT NULL AND fare_amount IS NOT NULL GROUP BY model_id
"""
