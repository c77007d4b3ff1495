"""Buy-timing features, the additive rule score, and predictions with a cache.

Features for all games come from a handful of per-game aggregates joined on game_id:
the hash-aggregated statistics, one struct aggregate for the latest row and the latest
all-time low, and the price trend. Each aggregate combines map-side, so the hot game is
never sorted in one task.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.expr import (DEFAULT_AS_OF, ntz_from_micros, ntz_micros, round_even,
                                      shop_order, ts_literal, whole_days)
from dealscope.operators.prices import fitted_trend, price_aggregate_columns, rounded_stats

# The ten features in model-vector order.
FEATURES = [
    "current_discount_pct", "days_since_min_price", "price_vs_avg_ratio",
    "max_historical_discount", "avg_discount_q4", "avg_discount_summer", "current_month",
    "days_since_last_sale", "sale_frequency", "price_trend_slope",
]
CONTEXT = ["current_price", "min_price", "max_price", "avg_price"]

MIN_ROWS = 3          # fewer primary rows than this: the game is not scored
DAYS_CAP = 730        # cap on the two day-count features
FRESH_LOW_DAYS = 365  # a low set less than a day ago reads as this many days
LOW_UNIT = Decimal(10) ** 20  # a cent of this outweighs any time in microseconds


def series_endpoints(prices: DataFrame, with_stats: bool = False) -> DataFrame:
    """Per game, in one aggregate: the latest row (series order), the latest time at the
    all-time low, and the last sale time; with ``with_stats`` also the price_stats
    columns and sale row count, computed in the same pass."""
    # The lowest price, then the latest time, as one number: such a minimum is kept in a hash
    # table, while for a struct every task would sort its rows.
    low_first = F.col("price_usd") * F.lit(LOW_UNIT) - ntz_micros(F.col("ts")).cast("decimal(19,0)")
    stats = price_aggregate_columns() if with_stats else []
    agg = prices.groupBy("game_id").agg(*stats,
        F.max(F.struct(F.col("ts"), shop_order("shop_id").alias("s"), F.col("id"),
                       F.col("price_usd"), F.coalesce(F.col("cut_pct"), F.lit(0)).alias("cut"))
              ).alias("last"),
        (F.min("price_usd") * F.lit(LOW_UNIT) - F.min(low_first)).cast("bigint").alias("low_us"),
        F.max(F.when(F.col("cut_pct") > 0, F.col("ts"))).alias("last_sale_ts"))
    ends = [F.col("last.price_usd").alias("last_price"), F.col("last.cut").alias("last_cut"),
            ntz_from_micros(F.col("low_us")).alias("low_ts"),
            "last_sale_ts"]
    if with_stats:
        return agg.select(*rounded_stats(agg, with_sale_rows=True), *ends)
    return agg.select("game_id", *ends)


def feature_columns(now: Column, slope: Column) -> list[Column]:
    """The ten features and four context prices at time ``now``, from the columns that
    ``series_endpoints`` gives with its statistics."""
    since_low = F.greatest(whole_days(now, F.col("low_ts")), F.lit(0))
    days_low = F.least(F.when(since_low == 0, F.lit(FRESH_LOW_DAYS)).otherwise(since_low),
                       F.lit(DAYS_CAP))
    days_sale = F.when(F.col("last_sale_ts").isNull(), F.lit(DAYS_CAP)).otherwise(
        F.least(whole_days(now, F.col("last_sale_ts")), F.lit(DAYS_CAP)))
    last_price = F.col("last_price").cast("double")
    ratio = F.when(F.col("avg_price") == 0, F.lit(1.0)).otherwise(
        round_even(last_price / F.col("avg_price"), 4))
    return [
        F.col("last_cut").cast("int").alias("current_discount_pct"),
        days_low.cast("int").alias("days_since_min_price"),
        ratio.alias("price_vs_avg_ratio"),
        F.col("max_discount").cast("double").alias("max_historical_discount"),
        F.col("avg_cut_q4").alias("avg_discount_q4"),
        F.col("avg_cut_summer").alias("avg_discount_summer"),
        F.month(now).cast("int").alias("current_month"),
        days_sale.cast("int").alias("days_since_last_sale"),
        round_even(F.col("sale_rows") / F.col("total_records"), 4).alias("sale_frequency"),
        F.coalesce(slope, F.lit(0.0)).alias("price_trend_slope"),
        last_price.alias("current_price"), *[F.col(c) for c in ("min_price", "max_price", "avg_price")]]


def price_features(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                   min_rows: int = MIN_ROWS) -> DataFrame:
    """The ten buy-timing features and four context prices per game with enough rows."""
    per_game = series_endpoints(prices, with_stats=True).filter(F.col("total_records") >= min_rows)
    trend = fitted_trend(prices).select("game_id", "slope")
    return per_game.join(trend, "game_id", "left").select(
        "game_id", *feature_columns(ts_literal(as_of), F.col("slope")))


def _first(*pairs: tuple[Column, float]) -> Column:
    expr = F.lit(0.0)
    for cond, points in reversed(pairs):
        expr = F.when(cond, F.lit(float(points))).otherwise(expr)
    return expr


def rule_points(features: DataFrame) -> Column:
    """Unclamped additive score: 50 plus the first matching adjustment of each line."""
    cut, ratio = F.col("current_discount_pct"), F.col("price_vs_avg_ratio")
    low, sale = F.col("days_since_min_price"), F.col("days_since_last_sale")
    month, slope, freq = F.col("current_month"), F.col("price_trend_slope"), F.col("sale_frequency")
    return (F.lit(50.0)
            + _first((cut >= 75, 35), (cut >= 50, 25), (cut >= 25, 12), (cut > 0, 5))
            + _first((ratio < 0.6, 15), (ratio < 0.8, 8), (ratio > 1.1, -8))
            + _first((low < 30, 20), (low < 90, 10))
            + _first((sale < 14, -5), ((sale > 300) & (freq > 0.2), 10))
            + _first((month.isin(11, 12), 8), (month.isin(6, 7), 6))
            + _first((slope < -0.01, 5), (slope > 0.01, -5)))


def rule_score(features: DataFrame) -> Column:
    """The additive score clamped to 0-100."""
    return F.least(F.greatest(rule_points(features), F.lit(0.0)), F.lit(100.0))


def signal_of(score: Column) -> Column:
    return F.when(score >= 55, F.lit("BUY")).otherwise(F.lit("WAIT"))


def reason_of(score: Column, cut: Column, month: Column) -> Column:
    """Reason code of a score band: deep_discount, multiple_indicators, favourable,
    year_end_sale_near, near_average, not_on_sale or weak_discount."""
    return (F.when(score >= 75, F.when(cut >= 50, "deep_discount").otherwise("multiple_indicators"))
            .when(score >= 55, "favourable")
            .when(score >= 40, F.when(month.isin(10, 11), "year_end_sale_near").otherwise("near_average"))
            .otherwise(F.when(cut == 0, "not_on_sale").otherwise("weak_discount")))


def rule_scores(features: DataFrame, keep_features: bool = False) -> DataFrame:
    """Rule score clamped to 0-100 with BUY/WAIT, a reason code and confidence 0.6."""
    scored = features.withColumn("score", rule_score(features))
    cols = ["game_id", "score",
            signal_of(F.col("score")).alias("signal"),
            reason_of(F.col("score"), F.col("current_discount_pct"), F.col("current_month")).alias("reason_code"),
            F.lit(0.6).alias("confidence")]
    if keep_features:
        cols += FEATURES + CONTEXT
    return scored.select(*cols)


def fresh_predictions(preds: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                      hours: int = 6) -> DataFrame:
    """Stored predictions computed strictly after ``as_of - hours``."""
    cutoff = ts_literal(as_of) - F.make_dt_interval(hours=F.lit(int(hours)))
    return preds.filter(F.col("computed_at") > cutoff)


def features_json(prefix: str = "") -> Column:
    """The ten features as a JSON object, in vector order."""
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in FEATURES]))


def predict_with_cache(games: DataFrame, prices: DataFrame, preds: DataFrame,
                       as_of: str | _dt.datetime = DEFAULT_AS_OF, force: bool = False,
                       scores: DataFrame | None = None) -> DataFrame:
    """Per catalog game: a fresh stored prediction unless forced, else a new score (games
    with enough rows only), always with current price context.

    ``scores`` replaces the rule scores (for instance with model scores); it must carry
    ``game_id, score, signal, reason_code, confidence``.
    """
    catalog = games.select(F.col("id").alias("game_id"), "title", "appid")
    context = series_endpoints(prices, with_stats=True).select(
        "game_id", "last_price", "last_cut", "min_price", "avg_price")
    if scores is None:
        scores = rule_scores(price_features(prices, as_of))
    new = scores.select("game_id", F.col("score").alias("new_score"), F.col("signal").alias("new_signal"),
                        F.col("reason_code").alias("new_reason"), F.col("confidence").alias("new_conf"))
    rows = catalog.join(new, "game_id", "left")
    if not force:
        cached = fresh_predictions(preds, as_of).select(
            "game_id", F.lit(True).alias("hit"), F.col("score").alias("c_score"),
            F.col("signal").alias("c_signal"), F.col("reason").alias("c_reason"))
        rows = rows.join(cached, "game_id", "left")
    else:
        rows = rows.withColumn("hit", F.lit(None).cast("boolean"))
        rows = rows.withColumn("c_score", F.lit(None)).withColumn("c_signal", F.lit(None)).withColumn(
            "c_reason", F.lit(None))
    hit = F.coalesce(F.col("hit"), F.lit(False))
    rows = rows.filter(hit | F.col("new_score").isNotNull())
    rows = rows.join(context, "game_id", "left")
    return rows.select(
        "game_id", "title", "appid",
        F.when(hit, F.coalesce(F.col("c_score").cast("double"), F.lit(0.0))).otherwise(F.col("new_score")).alias("score"),
        F.when(hit, F.coalesce(F.col("c_signal"), F.lit("WAIT"))).otherwise(F.col("new_signal")).alias("signal"),
        F.when(hit, F.coalesce(F.col("c_reason"), F.lit(""))).otherwise(F.col("new_reason")).alias("reason"),
        F.when(hit, F.lit(0.0)).otherwise(F.col("new_conf")).alias("confidence"),
        hit.alias("from_cache"),
        F.coalesce(F.col("last_price").cast("double"), F.lit(0.0)).alias("current_price"),
        F.coalesce(F.col("last_cut"), F.lit(0)).cast("int").alias("discount_pct"),
        F.coalesce(F.col("min_price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("avg_price"))


def stored_predictions(scored: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the prediction table for freshly scored games (rule or model scores with
    their features): 2-decimal score, signal, reason, feature JSON, stamped ``as_of``."""
    return scored.select(
        "game_id", F.round(F.col("score"), 2).cast("decimal(5,2)").alias("score"), "signal",
        F.col("reason_code").alias("reason"), features_json().alias("features"),
        ts_literal(as_of).alias("computed_at"))


def upsert_predictions(preds: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Next state of the prediction table: new rows replace their games' rows."""
    kept = preds.join(new_rows.select("game_id"), "game_id", "left_anti")
    return kept.unionByName(new_rows.select(*preds.columns))
