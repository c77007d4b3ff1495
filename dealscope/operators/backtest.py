"""The buy-timing rules and a price-drop model, judged on the past.

A *case* is a game at the start of a past month, described only by the prices known then and
judged by the prices of the days after. All months come from one pass over the history: each
game's days are summed up once, running sums over the days give what was known at any time,
and the month starts between two priced days share the sums of the earlier one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF, ntz_from_micros, ntz_micros, shop_order, ts_literal
from dealscope.functions.series import series_order
from dealscope.operators.prices import rounded_stats
from dealscope.operators.scoring import CONTEXT, FEATURES, MIN_ROWS, feature_columns, rule_score, signal_of
from dealscope.operators.training import MIN_SAMPLES, slope_of_sums

HORIZON_DAYS = 90
HOLDOUT_DAYS = 365

_Q4, _SUMMER = (10, 11, 12), (6, 7, 8)


def _daily_sums(prices: DataFrame) -> DataFrame:
    """Each game and day in one row: sums, extremes and the last row of the day.

    ``m, sp, sip`` count the prices above 0 and sum up their cents, alone and times their
    index within the day.
    """
    earlier = (Window.partitionBy("game_id", "day").orderBy(*series_order())
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = prices.select(
        "game_id", F.to_date("ts").alias("day"), "ts", "shop_id", "id", "price_usd", "cut_pct",
        F.when(F.col("price_usd") > 0, (F.col("price_usd") * 100).cast("decimal(12,0)")).alias("cents"),
    ).withColumn("i", F.count("cents").over(earlier).cast("decimal(20,0)"))
    sale = F.col("cut_pct") > 0
    return rows.groupBy("game_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(sale, F.lit(1))).alias("sales"),
        F.coalesce(F.sum(F.when(sale, F.col("cut_pct"))), F.lit(0)).alias("cuts"),
        F.max("cut_pct").alias("max_cut"), F.max(F.when(sale, F.col("ts"))).alias("last_sale_ts"),
        F.sum("price_usd").alias("total"), F.max("price_usd").alias("dearest"),
        F.min(F.struct("price_usd", F.negative(ntz_micros(F.col("ts"))).alias("neg_us"))).alias("low"),
        F.max(F.struct("ts", shop_order("shop_id").alias("shop"), "id", "price_usd",
                       F.coalesce("cut_pct", F.lit(0)).alias("cut"))).alias("last"),
        F.min(F.when(F.col("price_usd") > 0, F.col("price_usd"))).alias("day_low"),
        F.count("cents").alias("m"), F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(38,0)").alias("sp"),
        F.coalesce(F.sum(F.col("i") * F.col("cents")), F.lit(0)).cast("decimal(38,0)").alias("sip"))


def _known_so_far(days: DataFrame) -> DataFrame:
    """The same figures over all days of the game up to each one, and its ``next_day``."""
    game = Window.partitionBy("game_id").orderBy("day")
    so_far = game.rowsBetween(Window.unboundedPreceding, 0)
    month = F.month("day")

    def running(column: str, months: tuple[int, ...] = tuple(range(1, 13))):
        return F.sum(F.when(month.isin(*months), F.col(column)).otherwise(F.lit(0))).over(so_far)

    def mean_cut(*months: tuple[int, ...]):
        count = running("sales", *months)
        return F.when(count > 0, running("cuts", *months).cast("double") / count).otherwise(F.lit(0.0))

    offset = (F.sum("m").over(so_far) - F.col("m")).cast("decimal(20,0)")
    days = days.withColumn("placed", F.col("sip") + offset * F.col("sp"))
    known = days.select(
        "game_id", "day", F.lead("day").over(game).alias("next_day"),
        F.sum("rows").over(so_far).alias("total_records"), running("sales").alias("sale_rows"),
        F.min("low").over(so_far).alias("low"), F.max("last").over(so_far).alias("last"),
        F.max("last_sale_ts").over(so_far).alias("last_sale_ts"),
        F.max("dearest").over(so_far).alias("max_price_dec"),
        F.sum("total").over(so_far).alias("total"),
        F.coalesce(F.max("max_cut").over(so_far), F.lit(0)).alias("max_discount"),
        mean_cut().alias("avg_sale_raw"), mean_cut(_Q4).alias("avg_q4_raw"),
        mean_cut(_SUMMER).alias("avg_summer_raw"),
        F.sum("m").over(so_far).alias("m"), F.sum("sp").over(so_far).cast("decimal(38,0)").alias("sp"),
        F.sum("placed").over(so_far).cast("decimal(38,0)").alias("sip"))
    return known.select(
        "*", F.col("low.price_usd").alias("min_price_dec"),
        (F.col("total").cast("double") / F.col("total_records")).alias("avg_price_raw"),
        F.lit(None).cast("timestamp_ntz").alias("first_seen"), F.col("last.ts").alias("last_seen"))


def drop_cases(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF,
               horizon: int = HORIZON_DAYS) -> DataFrame:
    """``game_id, test_time``, features and context prices of each case, and what came after.

    ``lowest_later`` is the lowest price above 0 in the ``horizon`` days from ``test_time``,
    and ``got_cheaper`` tells whether it is below the last one before. Test times are all
    month starts whose horizon ends by ``as_of``. Cases with fewer than ``MIN_ROWS`` rows
    before, a last price of 0 or no later price are left out.
    """
    days = _daily_sums(prices)
    last_time = F.trunc(F.date_sub(ts_literal(as_of), horizon), "month")
    first = F.add_months(F.trunc("day", "month"), 1)
    until = F.least(F.trunc("next_day", "month"), last_time)
    known = _known_so_far(days).filter((F.col("total_records") >= MIN_ROWS)
                                       & (F.col("last.price_usd") > 0) & (first <= until))
    timed = known.withColumn("month", F.explode(F.sequence(first, until, F.expr("INTERVAL 1 MONTH"))))
    stats = timed.select(
        *rounded_stats(timed, with_sale_rows=True), "month", "last_sale_ts", "m", "sp", "sip",
        F.col("last.price_usd").alias("last_price"), F.col("last.cut").alias("last_cut"),
        ntz_from_micros(F.negative(F.col("low.neg_us"))).alias("low_ts"))
    now = F.col("month").cast("timestamp_ntz")
    cases = stats.select(
        "game_id", F.col("month").alias("day"), now.alias("test_time"), "last_price",
        *feature_columns(now, slope_of_sums(F.col("m"), F.col("sp"), F.col("sip"))))
    ahead = (Window.partitionBy("game_id").orderBy(F.unix_date("day")).rangeBetween(0, horizon - 1))
    judged = cases.unionByName(days.select("game_id", "day", "day_low"), allowMissingColumns=True)
    return (judged.withColumn("lowest_later", F.min("day_low").over(ahead))
            .filter(F.col("test_time").isNotNull() & F.col("lowest_later").isNotNull())
            .withColumn("got_cheaper", F.col("lowest_later") < F.col("last_price"))
            .select("game_id", "test_time", *FEATURES, *CONTEXT, "last_price", "lowest_later", "got_cheaper"))


def backtest_buy_signals(cases: DataFrame) -> DataFrame:
    """How often the rules' BUY (it did not get cheaper) and WAIT (it did) were right at each time."""
    signal = signal_of(rule_score(cases))
    right = F.when(signal == "BUY", ~F.col("got_cheaper")).otherwise(F.col("got_cheaper"))
    drop = F.greatest(F.col("last_price") - F.col("lowest_later"), F.lit(0).cast("decimal(10,2)"))
    return cases.groupBy("test_time", signal.alias("signal")).agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(right, F.lit(1))).alias("right_calls"),
        F.sum(drop).cast("double").alias("drops")).select(
            "test_time", "signal", "cases", "right_calls",
            (F.col("right_calls") / F.col("cases")).alias("hit_rate"),
            (F.col("drops") / F.col("cases")).alias("mean_drop"))


def split_cases(cases: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, horizon: int = HORIZON_DAYS,
                holdout: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame]:
    """Cases whose outcome was known ``holdout`` days before ``as_of``, and those that begin later."""
    cut = ts_literal(as_of) - F.make_dt_interval(days=F.lit(holdout))
    ends = F.col("test_time") + F.make_dt_interval(days=F.lit(horizon))
    return cases.filter(ends <= cut), cases.filter(F.col("test_time") >= cut)


def fit_drop_model(training: DataFrame, trees: int = 60, depth: int = 7, seed: int = 42) -> PipelineModel | None:
    """A forest whose trees' mean leaf share is the chance of a drop; None with too few cases."""
    if len(training.select("test_time").head(MIN_SAMPLES)) < MIN_SAMPLES:
        return None
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
        minInstancesPerNode=MIN_SAMPLES)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        training.select(*FEATURES, F.col("got_cheaper").cast("double").alias("label")))


def drop_chances(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``features`` with ``chance``, the model's chance that the game gets cheaper."""
    # With training cases of one kind only, the model knows no second class.
    share = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return model.transform(features).withColumn("chance", share).select(*features.columns, "chance")


def forecast_error(held_out: DataFrame) -> DataFrame:
    """Mean squared errors of ``chance`` and of ``base_rate`` against ``got_cheaper``."""
    outcome = F.col("got_cheaper").cast("double")
    return held_out.agg(F.count(F.lit(1)).alias("cases"),
                        F.avg((F.col("chance") - outcome) ** 2).alias("model_error"),
                        F.avg((F.col("base_rate") - outcome) ** 2).alias("base_error"))
