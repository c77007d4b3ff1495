"""Jobs: the buy-timing rules on past months, and a model of coming price drops."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import backtest as ops
from dealscope.operators.scoring import price_features
from dealscope.plans.prices import primary_prices
from dealscope.session import new_run_dir

AsOf = str | _dt.datetime

_FORECAST = "game_id string, test_time timestamp_ntz, got_cheaper boolean, base_rate double, chance double"


def backtest_buy_signals(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                         horizon: int = ops.HORIZON_DAYS) -> DataFrame:
    """How often BUY and WAIT would have been right at each past month start."""
    return ops.backtest_buy_signals(ops.drop_cases(primary_prices(spark, base), as_of, horizon))


def train_drop_forecast(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                        horizon: int = ops.HORIZON_DAYS, holdout: int = ops.HOLDOUT_DAYS,
                        folder: str | None = None) -> DataFrame:
    """Train on cases decided before the hold-out time; return each later case with its chance.

    ``folder`` (by default a new one in the shared working folder) gets the fitted ``model``,
    the ``held_out`` cases, their mean squared ``error`` beside that of the base rate, and the
    ``forecast``: the chance at ``as_of`` of each game with enough prices. With fewer than 20
    training cases nothing is written and there are no rows.
    """
    folder = folder or new_run_dir(spark, "drop-forecast")
    prices = primary_prices(spark, base)
    ops.drop_cases(prices, as_of, horizon).write.parquet(f"{folder}/cases")
    training, held_out = ops.split_cases(spark.read.parquet(f"{folder}/cases"), as_of, horizon, holdout)
    fitted = ops.fit_drop_model(training)
    if fitted is None:
        return spark.createDataFrame([], _FORECAST)
    fitted.write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    base_rate = training.agg(F.avg(F.col("got_cheaper").cast("double"))).first()[0]
    ops.drop_chances(held_out, model).withColumn("base_rate", F.lit(base_rate)).select(
        "game_id", "test_time", "got_cheaper", "base_rate", "chance").write.parquet(f"{folder}/held_out")
    judged = spark.read.parquet(f"{folder}/held_out")
    ops.forecast_error(judged).write.parquet(f"{folder}/error")
    ops.drop_chances(price_features(prices, as_of), model).select("game_id", "chance").write.parquet(
        f"{folder}/forecast")
    return judged
