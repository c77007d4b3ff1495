"""Jobs over one folder of stored tables: price-series reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import prices as ops
from dealscope.sources import tables as stored
from dealscope.sources.tables import Tables, table_path

AsOf = str | _dt.datetime


def primary_prices(spark: SparkSession, base: str) -> DataFrame:
    return ops.primary_store_prices(Tables(spark, base).price_history)


def load_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored history read with its declared schema and column defaults."""
    return stored.load_price_history(spark, table_path(base, "price_history"))


def primary_store_prices(spark: SparkSession, base: str) -> DataFrame:
    return primary_prices(spark, base)


def price_history_range(spark: SparkSession, base: str, since: str | None = None,
                        until: str | None = None) -> DataFrame:
    return ops.price_history_range(primary_prices(spark, base), Tables(spark, base).game_catalog,
                                   since, until)


def trailing_prices(spark: SparkSession, base: str, days: int = 90, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.trailing_prices(primary_prices(spark, base), days, as_of)


def latest_price(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_price(primary_prices(spark, base))


def price_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_stats(primary_prices(spark, base))


def days_since_low(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.days_since_low(primary_prices(spark, base), as_of)


def seasonal_patterns(spark: SparkSession, base: str) -> DataFrame:
    return ops.seasonal_patterns(primary_prices(spark, base))


def seasonal_calendar(spark: SparkSession, base: str) -> DataFrame:
    return ops.seasonal_calendar(ops.seasonal_patterns(primary_prices(spark, base)))


def price_histogram(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_histogram(primary_prices(spark, base))


def next_sale_estimate(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.next_sale_estimate(primary_prices(spark, base), as_of)


def best_sale_seasons(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return ops.best_sale_seasons(primary_prices(spark, base), as_of, k)


def downsample_series(spark: SparkSession, base: str, max_points: int = 300, days: int = 0,
                      as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.downsample_series(primary_prices(spark, base), max_points, days, as_of)


def sale_summary(spark: SparkSession, base: str, max_points: int = 300, days: int = 0,
                 as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    points = ops.downsample_series(primary_prices(spark, base), max_points, days, as_of)
    return ops.sale_summary(points)


def price_trend(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_trend(primary_prices(spark, base))


def history_page(spark: SparkSession, base: str, sales_only: bool = False, shop: str = "",
                 sort: str = "ts", descending: bool = True, page: int = 0, size: int = 20) -> DataFrame:
    return ops.history_page(primary_prices(spark, base), sales_only, shop, sort, descending, page, size)


def classify_deals(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_deals(primary_prices(spark, base))


def game_insights(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return ops.game_insights(primary_prices(spark, base), as_of)


def price_drop_events(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_drop_events(primary_prices(spark, base))


def shop_price_spread(spark: SparkSession, base: str) -> DataFrame:
    return ops.shop_price_spread(Tables(spark, base).price_history)
