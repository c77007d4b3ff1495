"""Boosted-tree model: refusal below 20 samples, beats the mean predictor, reload round trip."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dealscope.functions import series
from dealscope.operators import scoring, training
from dealscope.plans import model
from dealscope.plans.prices import primary_prices
from dealscope.sources.tables import Tables


@pytest.fixture(scope="module")
def trained(spark, sf001):
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    report = model.train_buy_timing_model(spark, sf001, path=path).collect()[0]
    return path, report


def test_report_and_baseline(spark, sf001, trained):
    _, report = trained
    assert report.status == "trained" and report.n_train > 0 and report.n_test > 0
    baseline = model.baseline_mae(spark, sf001).collect()[0].mae
    assert report.mae < baseline


def test_split_is_repeatable(spark, sf001):
    samples = model.training_set(spark, sf001)
    a = samples.filter(training.split_flag()).select("game_id", "prefix_len").collect()
    b = samples.repartition(5).filter(training.split_flag()).select("game_id", "prefix_len").collect()
    assert sorted(a) == sorted(b)
    n = samples.count()
    assert 0.1 * n < len(a) < 0.3 * n


def test_samples_are_made_in_more_tasks_when_there_are_more_prices(spark, sf001, monkeypatch, capsys):
    samples = sorted(model.training_set(spark, sf001).collect())
    monkeypatch.setattr(series, "ROWS_PER_TASK", 500)
    tasks = Tables(spark, sf001).price_history.count() // 500
    finer = model.training_set(spark, sf001)
    finer.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert tasks > 8
    assert f"hashpartitioning(game_id, day, {tasks})" in plan
    assert f"hashpartitioning(game_id, {tasks})" in plan
    assert sorted(finer.collect()) == samples


def test_sums_of_samples_need_no_sorted_prices(spark, sf001, capsys):
    model.training_set(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_prices_of_a_day_are_sorted_once(spark, sf001, capsys):
    training.prefix_aggregates(primary_prices(spark, sf001), 1).explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    # Once within each day, once for the days of each game.
    assert len(re.findall(r"\bSort \[", plan)) == 2


def test_features_read_the_prices_twice(spark, sf001, capsys):
    scoring.price_features(primary_prices(spark, sf001)).explain()
    # Once for the statistics and once for the trend.
    assert capsys.readouterr().out.count("FileScan parquet") == 2


def test_low_seen_twice_counts_from_its_latest_time(spark):
    prices = spark.sql("""
        SELECT game_id, CAST(id AS BIGINT) AS id, CAST(ts AS TIMESTAMP_NTZ) AS ts, 61 AS shop_id,
               CAST(price AS DECIMAL(10,2)) AS price_usd, 0 AS cut_pct
        FROM VALUES ('a', 1, '2024-01-01 00:00:00', 4.99), ('a', 2, '2025-03-01 10:20:30.123456', 4.99),
                    ('a', 3, '2026-01-01 00:00:00', 5.00), ('b', 4, '1969-12-31 23:59:59', 99999999.99),
                    ('c', 5, '2025-01-01 00:00:00', 0.00) AS t(game_id, id, ts, price)""")
    lows = {r.game_id: str(r.low_ts) for r in scoring.series_endpoints(prices).collect()}
    assert lows == {"a": "2025-03-01 10:20:30.123456", "b": "1969-12-31 23:59:59", "c": "2025-01-01 00:00:00"}


def test_reload_gives_identical_scores(spark, sf001, trained):
    path, _ = trained
    features = scoring.price_features(primary_prices(spark, sf001))
    first = training.model_scores(features, training.load_model(spark, path))
    second = training.model_scores(features, training.load_model(spark, path))
    assert sorted(first.collect()) == sorted(second.collect())
    rows = first.collect()
    assert all(0 <= r.score <= 100 for r in rows)
    assert all((r.signal == "BUY") == (r.score >= 55) or abs(r.score - 55) < 0.1 for r in rows)
    assert all(r.confidence == 0.85 for r in rows)


def test_missing_model_falls_back_to_rules(spark, sf001):
    features = scoring.price_features(primary_prices(spark, sf001))
    fallback = training.model_scores(features, training.load_model(spark, "/nonexistent/model"))
    assert sorted(fallback.collect()) == sorted(scoring.rule_scores(features).collect())


def test_too_few_samples_are_refused(spark, sf001):
    samples = model.training_set(spark, sf001).limit(19)
    report, fitted, held = training.train_model(samples, tempfile.mkdtemp(prefix="model-") + "/m")
    row = report.collect()[0]
    assert row.status == "too_few_samples" and row.mae is None and fitted is None and held is None


def test_evaluate_matches_formulas(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "label double, prediction double")
    row = training.evaluate_model(df).collect()[0]
    assert row.n == 3 and abs(row.mae - 2 / 3) < 1e-12
    assert abs(row.r2 - (1 - 2 / 8)) < 1e-12


def test_boosting_gets_one_part_of_the_samples_for_each_core(spark, sf001, monkeypatch):
    class Fitted(Exception):
        pass

    class Recorder:
        def fit(self, samples):
            raise Fitted(samples.rdd.getNumPartitions())

    monkeypatch.setattr(training, "model_pipeline", lambda *args, **kwargs: Recorder())
    samples = spark.range(1000).select(
        F.col("id").cast("string").alias("game_id"), F.lit(3).alias("prefix_len")).repartition(13)
    with pytest.raises(Fitted) as fitted:
        training.train_model(samples, "unused")
    assert fitted.value.args == (spark.sparkContext.defaultParallelism,)
