"""Training samples, the boosted-tree buy-timing model, its evaluation and scoring.

Samples are features of history prefixes: for a game with n primary rows, the prefixes
of length n, n-2, n-4, n-6 and n-8. Every row except a game's last nine belongs to all
five prefixes. One pass sums up each game and day, with the day's last nine rows apart; the
prefixes are put together from these sums.

The model is an MLlib ``Pipeline``: ``VectorAssembler`` over the ten features,
``StandardScaler`` (mean and deviation) and ``GBTRegressor``. The hold-out split hashes
the sample key with the seed, so it does not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF, round_even, ts_literal, whole_days
from dealscope.functions.series import dealt_by, series_order
from dealscope.operators.scoring import (DAYS_CAP, FEATURES, FRESH_LOW_DAYS, reason_of,
                                         rule_scores, series_endpoints, signal_of)

PREFIX_STEPS = 5        # prefixes n, n-2, ..., n-8
PREFIX_STRIDE = 2
MIN_PREFIX = 3
MIN_HISTORY_ROWS = 10   # rows over all shops for a game to be eligible
MIN_SAMPLES = 20
TAIL = PREFIX_STRIDE * (PREFIX_STEPS - 1) + 1   # rows not shared by all prefixes


def _parts(prices: DataFrame, size: int) -> DataFrame:
    """Each game and day in parts: its last ``TAIL`` rows one by one, and all before them.

    Per part: ``rows``, ``sales``, ``last_sale``, the count ``m`` of prices above 0, their sum
    ``sp`` in cents and ``sip``, the sum of each one's index in the part times its cents.
    """
    day = Window.partitionBy("game_id", "day")
    in_day = day.orderBy(*series_order())
    positive = F.col("price_usd") > 0
    rows = dealt_by(prices.select(
        "game_id", F.to_date("ts").alias("day"), "id", "ts", "shop_id", "price_usd",
        F.coalesce(F.col("cut_pct"), F.lit(0)).alias("cut"),
        F.when(positive, (F.col("price_usd") * 100).cast("bigint")).alias("cents"),
    ), size, "game_id", "day").select(
        "*", F.row_number().over(in_day).alias("nth"),
        F.count("cents").over(in_day.rowsBetween(Window.unboundedPreceding, -1)).alias("i"))
    # Counting the day's rows after they are in order saves sorting them a second time.
    later = F.count(F.lit(1)).over(day) - F.col("nth")
    rows = rows.select("*", F.least(later, F.lit(TAIL)).alias("part"))
    # The rows that stand alone, and the first of the others, have index 0 and add nothing.
    weighted = F.when((F.col("part") == TAIL) & (F.col("i") > 0),
                      F.col("i").cast("decimal(20,0)") * F.col("cents").cast("decimal(12,0)"))
    return rows.groupBy("game_id", "day", "part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cut") > 0, F.lit(1))).alias("sales"),
        F.max(F.when(F.col("cut") > 0, F.col("ts"))).alias("last_sale"),
        F.count("cents").alias("m"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(38,0)").alias("sp"),
        F.coalesce(F.sum(weighted), F.lit(0)).cast("decimal(38,0)").alias("sip"),
        F.max("cut").alias("cut"), F.max("price_usd").alias("price_usd"))


def prefix_aggregates(prices: DataFrame, size: int) -> DataFrame:
    """Per (game_id, prefix_len): rows, sale rows, last sale time, positive-price count and
    exact sums for the slope, plus the prefix's last cut and price. ``size`` is about the
    number of prices; it sets only the number of tasks."""
    game = Window.partitionBy("game_id")
    so_far = game.orderBy("day", F.col("part").desc()).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt_by(_parts(prices, size), size, "game_id").select(
        "*", (F.sum("m").over(so_far) - F.col("m")).cast("decimal(20,0)").alias("m_before"),
        (F.sum("rows").over(game) - F.sum("rows").over(so_far)).alias("after"))
    # A row with ``after`` later ones is in the prefixes that leave out no more than those.
    deepest = F.least(F.floor(F.col("after") / PREFIX_STRIDE), F.lit(PREFIX_STEPS - 1)).cast("int")

    def total(sip: Column, is_last: Column, cut: str, price: str) -> list[Column]:
        # Plain columns only: for a struct of the last row, Spark would sort all parts again.
        return [*[F.sum(c).cast(t).alias(c) for c, t in (
                    ("rows", "bigint"), ("sales", "bigint"), ("m", "bigint"), ("sp", "decimal(38,0)"))],
                F.sum(sip).cast("decimal(38,0)").alias("sip"), F.max("last_sale").alias("last_sale"),
                F.max(F.when(is_last, F.col(cut))).alias("last_cut"),
                F.max(F.when(is_last, F.col(price))).alias("last_price")]

    by_depth = placed.withColumn("depth", deepest).groupBy("game_id", "depth").agg(*total(
        F.col("sip") + F.col("m_before") * F.col("sp"),
        F.col("after") == F.col("depth") * PREFIX_STRIDE, "cut", "price_usd"))
    prefixes = by_depth.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("depth")))).groupBy(
        "game_id", "k").agg(*total(F.col("sip"), F.col("depth") == F.col("k"), "last_cut", "last_price"))
    return prefixes.filter(F.col("rows") >= MIN_PREFIX).select(
        "game_id", F.col("rows").cast("int").alias("prefix_len"), "rows", "sales", "last_sale",
        "m", "sp", "sip", "last_cut", "last_price")


def slope_of_sums(m: Column, sp: Column, sip: Column, min_rows: int = 5) -> Column:
    """The price trend of ``m`` prices from the sums of price and of index times price, in cents."""
    n = m.cast("double")
    num = n * sip.cast("double") - n * (n - 1) / 2 * sp.cast("double")
    den = n * n * (n * n - 1) / 12
    return F.when(m >= min_rows, round_even(num / den / 100, 6)).otherwise(F.lit(0.0))


def training_set(history: DataFrame, prices: DataFrame,
                 as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Samples per (game, prefix length): ten features and the label (the whole
    history's maximum discount). ``history`` is all shops; ``prices`` the primary rows."""
    eligible = (history.groupBy("game_id").agg(F.count(F.lit(1)).alias("all_rows"))
                .filter(F.col("all_rows") >= MIN_HISTORY_ROWS).select("game_id"))
    prefixes = prefix_aggregates(prices, history.count())
    stats = series_endpoints(prices, with_stats=True).drop("last_price", "last_cut", "last_sale_ts")
    now = ts_literal(as_of)
    since_low = F.greatest(whole_days(now, F.col("low_ts")), F.lit(0))
    days_low = F.least(F.when(since_low == 0, F.lit(FRESH_LOW_DAYS)).otherwise(since_low), F.lit(DAYS_CAP))
    days_sale = F.when(F.col("last_sale").isNull(), F.lit(DAYS_CAP)).otherwise(
        F.least(whole_days(now, F.col("last_sale")), F.lit(DAYS_CAP)))
    last_price = F.col("last_price").cast("double")
    ratio = F.when(F.col("avg_price") == 0, F.lit(1.0)).otherwise(round_even(last_price / F.col("avg_price"), 4))
    rows = prefixes.join(stats, "game_id").join(eligible, "game_id", "left_semi")
    return rows.select(
        "game_id", "prefix_len",
        F.col("last_cut").cast("int").alias("current_discount_pct"),
        days_low.cast("int").alias("days_since_min_price"),
        ratio.alias("price_vs_avg_ratio"),
        F.col("max_discount").cast("double").alias("max_historical_discount"),
        F.col("avg_cut_q4").alias("avg_discount_q4"),
        F.col("avg_cut_summer").alias("avg_discount_summer"),
        F.month(now).cast("int").alias("current_month"),
        days_sale.cast("int").alias("days_since_last_sale"),
        round_even(F.col("sales") / F.col("rows"), 4).alias("sale_frequency"),
        slope_of_sums(F.col("m"), F.col("sp"), F.col("sip")).alias("price_trend_slope"),
        F.col("max_discount").cast("double").alias("label"))


def split_flag(seed: int = 42, test_pct: int = 20) -> Column:
    """True for hold-out samples: a seeded hash of the sample key below ``test_pct``%."""
    return F.pmod(F.xxhash64(F.col("game_id"), F.col("prefix_len"), F.lit(seed)), F.lit(100)) < test_pct


def model_pipeline(rounds: int = 200, depth: int = 4, rate: float = 0.05, seed: int = 42) -> Pipeline:
    """Assemble the ten features, standardise them and fit boosted regression trees."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                     maxIter=rounds, maxDepth=depth, stepSize=rate, seed=seed),
    ])


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """n, mean absolute error and R squared of ``label`` against ``prediction``."""
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
        F.sum(F.col("label") ** 2).alias("s2"), F.sum("label").alias("s1"))
    sst = F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")
    return stats.select(F.col("n").cast("bigint"), "mae",
                        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def train_model(samples: DataFrame, path: str, rounds: int = 200, seed: int = 42,
                test_pct: int = 20) -> tuple[DataFrame, PipelineModel | None, DataFrame | None]:
    """Fit on the training part and save to ``path``. Returns the one-row report
    (status, n_train, n_test, mae, r2), the model and the hold-out predictions; with
    fewer than ``MIN_SAMPLES`` samples nothing is trained."""
    spark = samples.sparkSession
    flagged = samples.withColumn("__test", split_flag(seed, test_pct))
    n = samples.count()
    if n < MIN_SAMPLES:
        report = spark.createDataFrame(
            [("too_few_samples", None, None, None, None)],
            "status string, n_train bigint, n_test bigint, mae double, r2 double")
        return report, None, None
    # Boosting goes over the samples about a thousand times, so each core gets an equal part.
    cores = spark.sparkContext.defaultParallelism
    train = flagged.filter(~F.col("__test")).drop("__test").repartition(cores, "game_id", "prefix_len")
    test = flagged.filter(F.col("__test")).drop("__test")
    model = model_pipeline(rounds, seed=seed).fit(train)
    model.write().overwrite().save(path)
    held_out = model.transform(test).select("game_id", "prefix_len", "label", "prediction")
    metrics = evaluate_model(held_out)
    counts = flagged.agg(F.count(F.when(~F.col("__test"), F.lit(1))).alias("n_train"),
                         F.count(F.when(F.col("__test"), F.lit(1))).alias("n_test"))
    report = (counts.withColumn("__one", F.lit(0))
              .join(metrics.withColumn("__one", F.lit(0)), "__one").select(
                  F.lit("trained").alias("status"), F.col("n_train").cast("bigint"),
                  F.col("n_test").cast("bigint"), "mae", "r2"))
    return report, model, held_out


def load_model(spark: SparkSession, path: str | None) -> PipelineModel | None:
    """The saved pipeline at ``path``, or None when there is none. Other faults are raised."""
    if not path:
        return None
    try:
        return PipelineModel.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def model_scores(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Model prediction clamped to 0-100 (1 decimal, confidence 0.85) with signal and
    reason from the clamped score; the rule scores when there is no usable model."""
    if model is None:
        return rule_scores(features)
    try:
        predicted = model.transform(features)
    except (AnalysisException, IllegalArgumentException):  # made for other columns
        return rule_scores(features)
    clamped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    out = predicted.withColumn("__s", clamped)
    return out.select(
        "game_id", round_even(F.col("__s"), 1).alias("score"), signal_of(F.col("__s")).alias("signal"),
        reason_of(F.col("__s"), F.col("current_discount_pct"), F.col("current_month")).alias("reason_code"),
        F.lit(0.85).alias("confidence"))
