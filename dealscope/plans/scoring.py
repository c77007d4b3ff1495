"""Jobs: buy-timing features, rule scores and predictions with the stored cache."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import scoring as ops
from dealscope.plans.prices import primary_prices
from dealscope.plans.store import TableStore
from dealscope.sources.tables import Tables

AsOf = str | _dt.datetime


def price_features(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.price_features(primary_prices(spark, base), as_of)


def rule_scores(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.rule_scores(ops.price_features(primary_prices(spark, base), as_of))


def fresh_predictions(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                      hours: int = 6) -> DataFrame:
    return ops.fresh_predictions(Tables(spark, base).prediction_cache, as_of, hours)


def predict_with_cache(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                       force: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return ops.predict_with_cache(t.game_catalog, primary_prices(spark, base), t.prediction_cache,
                                  as_of, force)


def upsert_predictions(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                       store_root: str | None = None) -> DataFrame:
    """Score every game by the rules and write the next prediction_cache snapshot."""
    store = TableStore(spark, base, store_root)
    prices = ops.price_features(primary_prices(spark, base), as_of)
    new_rows = ops.stored_predictions(ops.rule_scores(prices, keep_features=True), as_of)
    nxt = ops.upsert_predictions(store.read("prediction_cache"), new_rows)
    return store.write_snapshot("prediction_cache", nxt)
