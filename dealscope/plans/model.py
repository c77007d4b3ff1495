"""Jobs: training samples, model training, evaluation and model scores.

Training 200 boosting rounds is the expensive step, so within one session the model
for the same samples is trained once, saved under the shared working folder, and reloaded
by the evaluation and scoring jobs. The hold-out split is a seeded
hash of the sample key, so the reloaded model is evaluated on exactly the samples it
never saw.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import scoring, training
from dealscope.plans.prices import primary_prices
from dealscope.session import work_dir
from dealscope.sources.tables import Tables

AsOf = str | _dt.datetime

_TRAINED: dict[tuple, tuple[str, list]] = {}


def training_set(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return training.training_set(Tables(spark, base).price_history, primary_prices(spark, base), as_of)


def _samples(spark: SparkSession, base: str, as_of: AsOf) -> DataFrame:
    """The samples, computed once and kept in the checkpoint folder."""
    work_dir(spark)
    return training_set(spark, base, as_of).checkpoint()


def _train(spark: SparkSession, samples: DataFrame, rounds: int,
           path: str | None = None) -> tuple[str, list]:
    content = samples.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*samples.columns).cast("decimal(38,0)")))
    key = (spark.sparkContext.applicationId, *content.first(), rounds)
    if path is None and key in _TRAINED:
        return _TRAINED[key]
    target = path or os.path.join(work_dir(spark), "models", uuid.uuid4().hex)
    report, _, _ = training.train_model(samples, target, rounds)
    result = (target, report.collect())
    if path is None:
        _TRAINED[key] = result
    return result


def train_buy_timing_model(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                           path: str | None = None, rounds: int = 200) -> DataFrame:
    """Build samples, fit and save the model; report hold-out error in one row."""
    _, rows = _train(spark, _samples(spark, base, as_of), rounds, path)
    return spark.createDataFrame(rows, "status string, n_train bigint, n_test bigint, mae double, r2 double")


def evaluate_model(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                   rounds: int = 200) -> DataFrame:
    """Hold-out n, MAE and R squared of the trained model."""
    samples = _samples(spark, base, as_of)
    path, _ = _train(spark, samples, rounds)
    model = training.load_model(spark, path)
    held = samples.filter(training.split_flag())
    if model is None:
        return spark.createDataFrame([], "n bigint, mae double, r2 double")
    return training.evaluate_model(model.transform(held).select("label", "prediction"))


def model_scores(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                 model_path: str | None = None, rounds: int = 200) -> DataFrame:
    """Score every game's features with the saved model (the session's trained model when
    no path is given); rule scores when the model is missing or unusable."""
    if model_path is None:
        model_path, _ = _train(spark, _samples(spark, base, as_of), rounds)
    features = scoring.price_features(primary_prices(spark, base), as_of)
    return training.model_scores(features, training.load_model(spark, model_path))


def baseline_mae(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """MAE of predicting the training mean for every hold-out sample (the bar a model
    must beat)."""
    samples = _samples(spark, base, as_of).withColumn("__test", training.split_flag())
    mean = samples.filter(~F.col("__test")).agg(F.avg("label").alias("m")).withColumn("__one", F.lit(0))
    held = samples.filter(F.col("__test")).withColumn("__one", F.lit(0))
    return (held.join(F.broadcast(mean), "__one", "inner")
            .agg(F.avg(F.abs(F.col("label") - F.col("m"))).alias("mae")))
