"""Jobs over one folder of stored tables: catalog listings, rankings and audits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import catalog as ops
from dealscope.plans.prices import primary_prices
from dealscope.sources.tables import Tables


def listable_games(spark: SparkSession, base: str) -> DataFrame:
    return ops.listable_games(Tables(spark, base).game_catalog)


def lookup_games_by_key(spark: SparkSession, base: str, on: str = "appid") -> DataFrame:
    """Catalog games for every appid (or game id) that a landed lookup asked about."""
    t = Tables(spark, base)
    asked = t.landed_responses.filter(F.col("feed") == ("lookup" if on == "appid" else "info"))
    keys = asked.select(F.col("appid") if on == "appid" else F.col("request_key"))
    return ops.lookup_by_key(t.game_catalog, keys, on)


def top_deals(spark: SparkSession, base: str, limit: int = 24) -> DataFrame:
    return ops.top_deals(Tables(spark, base).game_catalog, primary_prices(spark, base), limit)


def top_signals(spark: SparkSession, base: str, signal: str = "BUY", limit: int = 24) -> DataFrame:
    t = Tables(spark, base)
    return ops.top_signals(t.prediction_cache, t.game_catalog, primary_prices(spark, base), signal, limit)


def catalog_listing(spark: SparkSession, base: str, limit: int = 50, offset: int = 0) -> DataFrame:
    return ops.catalog_listing(Tables(spark, base).game_catalog, primary_prices(spark, base), limit, offset)


def deal_bands(spark: SparkSession, base: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return ops.deal_bands(t.game_catalog, primary_prices(spark, base), t.prediction_cache, as_of)


def orphan_games(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ops.orphan_games(t.game_catalog, t.price_history, limit)


def store_distribution(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    return ops.store_distribution(Tables(spark, base).price_history, limit)


def catalog_health(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.catalog_health(t.game_catalog, t.price_history)


def overview_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.overview_stats(t.game_catalog, t.price_history, t.prediction_cache)


def audit_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.audit_catalog(t.game_catalog, t.price_history)


def game_detail(spark: SparkSession, base: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.game_detail(Tables(spark, base).game_catalog, primary_prices(spark, base), as_of)
