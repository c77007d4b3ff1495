"""Past cases against features of truncated histories, and the drop forecast on held-out months."""

import datetime as dt
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dealscope.operators import backtest, scoring
from dealscope.plans import backtest as jobs
from dealscope.plans.prices import primary_prices

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module")
def cases(spark, sf0001):
    return backtest.drop_cases(primary_prices(spark, sf0001), AS_OF).cache()


@pytest.mark.parametrize("time", ["2022-04-01", "2024-02-01", "2025-12-01", "2026-04-01"])
def test_cases_equal_scores_of_truncated_histories(spark, sf0001, cases, time):
    prices = primary_prices(spark, sf0001)
    start = dt.datetime.fromisoformat(time)
    known = prices.filter(F.col("ts") < F.lit(time).cast("timestamp_ntz"))
    later = {r.game_id: r.low for r in prices.filter(
        (F.col("ts") >= F.lit(time).cast("timestamp_ntz")) & (F.col("price_usd") > 0)
        & (F.col("ts") < F.lit(str(start + dt.timedelta(days=90))).cast("timestamp_ntz"))
    ).groupBy("game_id").agg(F.min("price_usd").alias("low")).collect()}
    columns = ["game_id", *scoring.FEATURES, *scoring.CONTEXT]
    expected = {tuple(r) + (later[r.game_id],) for r in scoring.price_features(known, start).select(*columns).collect()
                if r.current_price > 0 and r.game_id in later}
    found = cases.filter(F.col("test_time") == F.lit(time).cast("timestamp_ntz"))
    assert {tuple(r) for r in found.select(*columns, "lowest_later").collect()} == expected
    assert len(expected) > 5


def test_hit_rates_and_last_test_time(cases):
    rows = backtest.backtest_buy_signals(cases).collect()
    assert max(r.test_time for r in rows) == dt.datetime(2026, 4, 1)
    assert sum(r.cases for r in rows) == cases.count()
    for r in rows:
        assert 0 <= r.right_calls <= r.cases and r.hit_rate == r.right_calls / r.cases and r.mean_drop >= 0
    buy = [r for r in rows if r.signal == "BUY"]
    scored = cases.withColumn("buy", scoring.rule_score(cases) >= 55)
    assert sum(r.right_calls for r in buy) == scored.filter("buy AND NOT got_cheaper").count()


def test_cases_of_one_game(spark):
    # A made-up series: the price falls in March, is missing (0) in April and rises in May.
    rows = [("g", "2025-01-05", "20", 0), ("g", "2025-01-05", "20", None), ("g", "2025-01-20", "20", 0),
            ("g", "2025-03-31", "15", 25), ("g", "2025-04-30", "0", 0), ("g", "2025-05-31", "30", 0)]
    prices = spark.createDataFrame(
        [(i, *r, 61) for i, r in enumerate(rows)], "id long, game_id string, ts string, price_usd string, "
        "cut_pct int, shop_id int").withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn(
            "price_usd", F.col("price_usd").cast("decimal(10,2)"))
    # No month has a price above 0 within 30 days but May, before which the last price is 0.
    assert backtest.drop_cases(prices, "2025-07-31 00:00:00", 30).count() == 0
    found = backtest.drop_cases(prices, "2025-07-31 00:00:00", 61).orderBy("test_time").collect()
    assert [(r.test_time.month, float(r.last_price), float(r.lowest_later), r.got_cheaper) for r in found] == [
        (2, 20.0, 15.0, True), (3, 20.0, 15.0, True), (4, 15.0, 30.0, False)]
    assert backtest.drop_cases(prices.limit(0)).count() == 0


def test_forecast_beats_the_base_rate_and_reloads(spark, sf001):
    folder = tempfile.mkdtemp(prefix="forecast-") + "/run"
    held_out = jobs.train_drop_forecast(spark, sf001, folder=folder)
    error = spark.read.parquet(f"{folder}/error").first()
    assert error.cases == held_out.count() > 100
    assert error.model_error < error.base_error
    cases = spark.read.parquet(f"{folder}/cases")
    training, later = backtest.split_cases(cases)
    assert training.agg(F.max("test_time")).first()[0] <= dt.datetime(2025, 4, 1)
    again = backtest.drop_chances(later, PipelineModel.load(f"{folder}/model"))
    assert again.join(held_out, ["game_id", "test_time", "chance"]).count() == held_out.count()
    games = scoring.price_features(primary_prices(spark, sf001)).count()
    assert spark.read.parquet(f"{folder}/forecast").count() == games


def test_too_few_cases_give_no_forecast(spark, sf0001):
    assert jobs.train_drop_forecast(spark, sf0001, as_of="2022-06-01 00:00:00").count() == 0
