"""Streams over several micro-batches and restarts equal the batch results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealscope.operators import reference_sql
from dealscope.plans import sync
from dealscope.plans.store import TableStore
from dealscope.sources.schemas import WISHLIST_CHECKS
from dealscope.sources.tables import Tables
from dealscope.streaming import alerts, ingest, lows
from tests.compare import assert_same_rows


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``order``."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))


def _key(r):
    return tuple((x is None, x) for x in r)


def test_ingest_stream_with_restart_equals_batch_append(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    responses = Tables(spark, sf001).landed_responses
    staged = os.path.join(work, "landed")
    _split_into_files(responses, staged, 4, "response_id")
    store = TableStore(spark, sf001, os.path.join(work, "store"))
    checkpoint = os.path.join(work, "checkpoint")
    first = [os.path.join(staged, f"part-{i:03d}") for i in (1, 2)]
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    for p in first:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    ingest.run_price_ingest(spark, incoming + "/*", store, checkpoint, max_files=1)
    for i in (3, 4):
        p = os.path.join(staged, f"part-{i:03d}")
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    ingest.run_price_ingest(spark, incoming + "/*", store, checkpoint, max_files=1)
    streamed = sorted((tuple(r) for r in ingest.appended_rows(store).collect()), key=_key)
    batch = sorted((tuple(r) for r in sync.append_prices(spark, sf001, os.path.join(work, "batch")).collect()),
                   key=_key)
    assert streamed == batch and len(batch) > 0


def test_cooldown_worked_example(spark):
    # Made-up checks for one pair: qualifying hours 0, 20, 24, 40 and 48.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("u1", 7, t0 + dt.timedelta(hours=h), 5.0, 50, 10.0, "WAIT") for h in (0, 20, 24, 40, 48)]
    df = spark.createDataFrame(rows, WISHLIST_CHECKS)
    got = [r.ts for r in alerts.cooldown_batch(alerts.qualifying_checks(df)).orderBy("ts").collect()]
    hours = [round((t.replace(tzinfo=dt.timezone.utc) - t0).total_seconds() / 3600) for t in got]
    assert hours == [0, 24, 48]


def test_cooldown_stream_with_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="alerts-")
    checks = Tables(spark, sf001).wishlist_checks
    staged = os.path.join(work, "staged")
    _split_into_files(checks, staged, 5, "ts")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    for i in (1, 2, 3):
        os.rename(os.path.join(staged, f"part-{i:03d}"), os.path.join(incoming, f"part-{i:03d}"))
    alerts.run_alert_cooldown(spark, incoming + "/*", sink, checkpoint, max_files=1).collect()
    for i in (4, 5):
        os.rename(os.path.join(staged, f"part-{i:03d}"), os.path.join(incoming, f"part-{i:03d}"))
    streamed = alerts.run_alert_cooldown(spark, incoming + "/*", sink, checkpoint, max_files=1)
    batch = alerts.cooldown_batch(alerts.qualifying_checks(checks))
    got = sorted((tuple(r) for r in streamed.collect()), key=_key)
    want = sorted((tuple(r) for r in batch.collect()), key=_key)
    assert got == want and len(want) > 0


def test_cooldown_batch_matches_python_fold(spark, sf001):
    checks = Tables(spark, sf001).wishlist_checks
    qual = alerts.qualifying_checks(checks).collect()
    by_pair = {}
    for r in qual:
        by_pair.setdefault((r.steam_id, r.appid), []).append(r)
    expected = []
    for pair, rows in by_pair.items():
        last = None
        for r in sorted(rows, key=lambda r: (r.ts, r.alert_type, r.current_price if r.current_price is not None else -1,
                                              r.discount_pct if r.discount_pct is not None else -1)):
            if last is None or r.ts - last >= dt.timedelta(hours=24):
                last = r.ts
                expected.append((pair, r.ts))
    got = [((r.steam_id, r.appid), r.ts) for r in alerts.cooldown_batch(alerts.qualifying_checks(checks)).collect()]
    assert sorted(got) == sorted(expected)


def test_cooldown_stream_in_arrival_order_with_late_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="alerts-late-")
    checks = Tables(spark, sf001).wishlist_checks
    arrival = checks.withColumn("__arrival", F.monotonically_increasing_id())
    staged = os.path.join(work, "staged")
    ranked = arrival.withColumn("__part", F.ntile(4).over(Window.orderBy("__arrival")))
    for i in range(1, 5):
        ranked.filter(F.col("__part") == i).drop("__part", "__arrival").coalesce(1).write.parquet(
            os.path.join(staged, f"part-{i:03d}"))
    late = checks.withColumn("__arrival", F.monotonically_increasing_id()).withColumn(
        "__prev", F.max("ts").over(Window.orderBy("__arrival").rowsBetween(Window.unboundedPreceding, -1)))
    assert late.filter(F.col("ts") < F.col("__prev")).count() > 0
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    for i in (1, 2):
        os.rename(os.path.join(staged, f"part-{i:03d}"), os.path.join(incoming, f"part-{i:03d}"))
    alerts.run_alert_cooldown(spark, incoming + "/*", sink, checkpoint, max_files=1).collect()
    for i in (3, 4):
        os.rename(os.path.join(staged, f"part-{i:03d}"), os.path.join(incoming, f"part-{i:03d}"))
    streamed = alerts.run_alert_cooldown(spark, incoming + "/*", sink, checkpoint, max_files=1)
    batch = alerts.cooldown_batch(alerts.qualifying_checks(checks))
    got = sorted((tuple(r) for r in streamed.collect()), key=_key)
    want = sorted((tuple(r) for r in batch.collect()), key=_key)
    assert got == want and len(want) > 0


def test_cooldown_places_checks_that_come_a_month_late(spark):
    work = tempfile.mkdtemp(prefix="alerts-month-")
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "steam_id string, appid int, ts timestamp, current_price double, discount_pct int, " \
             "all_time_low double, signal string"
    runs = []
    # Days after the start in order of arrival; a check at day 0.5 comes after one at day 40.
    for number, days in enumerate([[1.0, 40.0], [0.5], [1.6]]):
        rows = [("p", 1, start + dt.timedelta(days=d), 5.0, 60, 5.0, "BUY") for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/in/part-{number}")
        found = alerts.run_alert_cooldown(spark, f"{work}/in/*", f"{work}/log", f"{work}/checkpoint")
        runs.append(sorted((r.ts.astimezone(dt.timezone.utc) - start) / dt.timedelta(days=1)
                           for r in found.collect()))
    assert runs == [[1.0, 40.0], [0.5, 40.0], [0.5, 1.6, 40.0]]


def test_ingest_does_not_depend_on_the_order_of_delivery(spark, sf0001):
    work = tempfile.mkdtemp(prefix="ingest-reverse-")
    landed = Tables(spark, sf0001).landed_responses.filter("feed = 'price_history'")
    # Made-up conflict: each response comes once more, later in order, with other prices.
    again = landed.withColumn("response_id", F.col("response_id") + 1_000_000).withColumn(
        "body", F.regexp_replace("body", r'"amount": ?[0-9.]+', '"amount": 1.23'))
    assert again.join(landed, "body", "left_anti").count() > 0
    store = TableStore(spark, sf0001, os.path.join(work, "store"))
    for number, part in enumerate([again, landed, again]):
        part.coalesce(1).write.parquet(f"{work}/in/part-{number}")
        ingest.run_price_ingest(spark, f"{work}/in/*", store, f"{work}/checkpoint")
    got = sorted((tuple(r) for r in ingest.appended_rows(store).collect()), key=_key)
    batch = sync.append_prices(spark, sf0001, os.path.join(work, "batch"))
    assert got == sorted((tuple(r) for r in batch.collect()), key=_key) and got
    assert store.read("price_history").groupBy("id").count().filter("count > 1").isEmpty()


def test_new_lows_are_told_once_whatever_the_batches(spark, sf0001, monkeypatch):
    work = tempfile.mkdtemp(prefix="lows-")
    t = Tables(spark, sf0001)
    # A few rows to a block, so that most games have several.
    monkeypatch.setattr(lows, "BLOCK_BITS", 5)
    _split_into_files(t.price_history, f"{work}/staged", 4, "id")
    os.makedirs(f"{work}/in")
    for parts in ((1, 2), (3, 4)):
        for i in parts:
            os.rename(f"{work}/staged/part-{i:03d}", f"{work}/in/part-{i:03d}")
            os.utime(next(e.path for e in os.scandir(f"{work}/in/part-{i:03d}") if e.name.endswith(".parquet")), (i, i))
        found = lows.run_new_lows(spark, f"{work}/in/*", t.game_catalog, t.player_wishlist, f"{work}/out",
                                  f"{work}/checkpoint", max_files=1)
    rows = found.collect()
    assert_same_rows(found, sf0001, reference_sql("stream_new_lows"))
    # As after a failure between a batch and its commit: the last batch runs once more.
    last = max(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())
    assert last == 3 and rows
    for name in (f"{last}", f".{last}.crc"):
        os.rename(f"{work}/checkpoint/commits/{name}", f"{work}/uncommitted-{name}")
    again = lows.run_new_lows(spark, f"{work}/in/*", t.game_catalog, t.player_wishlist, f"{work}/out",
                              f"{work}/checkpoint", max_files=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
