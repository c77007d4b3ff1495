"""Compaction, the audit of landed responses and title links, each run twice or counted again."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from dealscope.operators.catalog import link_games_by_title
from dealscope.plans import sync, upkeep
from dealscope.plans.store import TableStore
from dealscope.sources import payloads
from dealscope.sources.tables import Tables


def test_compaction_keeps_first_arrivals_and_appends_the_same(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, sf0001, root)
    history = store.read("price_history")
    store.append("price_history", history.withColumn("id", F.col("id") + 10 ** 9))
    counts = upkeep.compact_price_history(spark, sf0001, root).first()
    rows = sorted(history.collect(), key=lambda r: r.id)
    first = {}
    for r in rows:
        first.setdefault((r.game_id, r.ts, -1 if r.shop_id is None else r.shop_id), r)
    assert tuple(counts) == (2 * len(rows), len(first), 2 * len(rows) - len(first))
    assert {tuple(r) for r in store.read("price_history").collect()} == {tuple(r) for r in first.values()}
    assert len(store.paths("price_history")) == 1
    assert upkeep.compact_price_history(spark, sf0001, root).first().rows_removed == 0
    plain = sync.append_prices(spark, sf0001, tempfile.mkdtemp(prefix="store-"))
    assert sorted(map(str, sync.append_prices(spark, sf0001, root).collect())) == sorted(map(str, plain.collect()))


def test_appends_read_only_the_months_of_their_rows(spark, sf0001):
    store = TableStore(spark, sf0001, tempfile.mkdtemp(prefix="store-"))
    history = store.write_snapshot("price_history", store.read("price_history"))
    old = history.orderBy("ts").limit(1)
    near = store.read("price_history", near=old)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThanOrEqual(ts" in plan
    row = old.first()
    assert row in near.collect() and near.select(F.trunc("ts", "month")).distinct().count() == 1
    # A made-up backfill: a stored key, and the same day at a shop without a row there.
    batch = old.unionByName(old.withColumn("shop_id", F.lit(987))).withColumn("response_id", F.lit(1)).withColumn(
        "entry_pos", F.lit(1))
    for new_rows in (1, 0):
        added = sync.append_price_rows(store, batch, ["response_id", "entry_pos"]).collect()
        assert [(r.game_id, r.ts, r.shop_id) for r in added] == [(row.game_id, row.ts, 987)] * new_rows
    assert store.read("price_history").count() == history.count() + 1
    assert store.highest_id("price_history") == history.agg(F.max("id")).first()[0] + 1


def test_audit_accounts_for_every_response(spark, sf001):
    quarantine = tempfile.mkdtemp(prefix="audit-") + "/unusable"
    rows = upkeep.audit_landed_responses(spark, sf001, quarantine).collect()
    landed = Tables(spark, sf001).landed_responses
    assert sorted(r.response_id for r in rows) == sorted(r.response_id for r in landed.select("response_id").collect())
    total = lambda feed: sum(r.rows_parsed for r in rows if r.feed == feed)
    assert total("price_history") == payloads.parse_price_payloads(landed).count() > 0
    assert total("owned_games") == payloads.parse_owned_games(landed).count() > 0
    broken = set()
    for r in landed.filter("http_status = 200").collect():
        try:
            json.loads(r.body or "")
        except ValueError:
            broken.add(r.response_id)
    assert {r.response_id for r in rows if r.outcome == "invalid_json"} == broken
    assert {"parsed", "empty", "http_error"} <= {r.outcome for r in rows}
    assert all((r.outcome == "parsed") == (r.rows_parsed > 0) for r in rows)
    aside = spark.read.parquet(quarantine)
    assert aside.count() == sum(r.outcome in ("http_error", "invalid_json") for r in rows)


def test_links_by_title_cover_each_status(spark):
    # Made-up catalog games and apps.
    games = [("new", " Portal™ ", None), ("same1", "Twin", None), ("same2", "twin", None), ("two", "Pair", None),
             ("late", "Old", None), ("none", "Nowhere", None), ("empty", "™", None), ("has", "Old", 5), ("null", None, None)]
    apps = [(1, "PORTAL"), (1, "portal "), (2, "Twin"), (3, "Pair"), (4, "pair"), (5, "old"), (6, None), (7, " ")]
    found = link_games_by_title(spark.createDataFrame(games, "id string, title string, appid int"),
                                spark.createDataFrame(apps, "appid int, title string"))
    assert {r.game_id: (r.status, r.appid) for r in found.collect()} == {
        "new": ("linked", 1), "same1": ("ambiguous", None), "same2": ("ambiguous", None),
        "two": ("ambiguous", None), "late": ("taken", None), "none": ("unmatched", None),
        "empty": ("unmatched", None), "null": ("unmatched", None)}


def test_linking_again_links_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    before = {r.id: r for r in Tables(spark, sf001).game_catalog.collect()}
    linked = {r.game_id: r.appid for r in upkeep.link_games_by_title(spark, sf001, root).collect() if r.appid}
    after = {r.id: r for r in TableStore(spark, sf001, root).read("game_catalog").collect()}
    assert after == {i: r if i not in linked else type(r)(**(r.asDict() | {"appid": linked[i]}))
                     for i, r in before.items()}
    assert upkeep.link_games_by_title(spark, sf001, root).filter("status = 'linked'").count() == 0


def _tables(store, names):
    return {n: sorted(map(str, store.read(n).collect())) for n in names}


def test_intake_merges_each_response_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    names = ["game_catalog", "players", "player_games", "price_history", "player_wishlist"]
    store = TableStore(spark, sf0001, root)
    before = {n: store.read(n).collect() for n in names}
    # As after a run that stopped midway: one table is written, and nothing is recorded.
    sync.upsert_library(spark, sf0001, store_root=root)
    upkeep.load_new_responses(spark, sf0001, store_root=root)
    whole = tempfile.mkdtemp(prefix="store-")
    report = {r.table_name: r for r in upkeep.load_new_responses(spark, sf0001, store_root=whole).collect()}
    after = _tables(TableStore(spark, sf0001, whole), names)
    assert _tables(store, names) == after
    for name in names:
        r, old = report[name], set(map(str, before[name]))
        assert (r.rows_before, r.rows_after) == (len(before[name]), len(after[name]))
        assert r.rows_added + r.rows_changed == len(set(after[name]) - old)
    assert report["price_history"].rows_added and report["player_games"].rows_added
    assert sum(r.rows_changed for r in report.values()) > 0
    again = upkeep.load_new_responses(spark, sf0001, dt.datetime(2027, 1, 1), whole).collect()
    assert {(r.rows_added, r.rows_changed) for r in again} == {(0, 0)}
    assert _tables(TableStore(spark, sf0001, whole), names) == after


def test_missing_prices_are_set_aside_once(spark, sf0001):
    root, aside = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="aside-")
    store = TableStore(spark, sf0001, root)
    # Made-up rows: price, regular price and cut; the first three lack their price.
    rows = [(0, 20, 50), (0, 20, None), (0, 20, 50), (0, 20, 100), (0, 0, 0), (0, None, 0), (5, 20, 75)]
    made = spark.createDataFrame([(i, "a" if i < 3 or i == 6 else "b", dt.datetime(2026, 1, 1), *r, 61)
                                  for i, r in enumerate(rows)],
                                 "id long, game_id string, ts timestamp_ntz, price_usd int, regular_usd int, "
                                 "cut_pct int, shop_id int")
    types = store.read("price_history").schema
    made = made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in types])
    store.write_snapshot("price_history", made)
    found = upkeep.repair_missing_prices(spark, sf0001, f"{aside}/first", root).collect()
    assert [tuple(r) for r in found] == [("a", 3, 0, 5)]
    assert sorted(r.id for r in spark.read.parquet(f"{aside}/first").collect()) == [0, 1, 2]
    assert sorted(r.id for r in store.read("price_history").collect()) == [3, 4, 5, 6]
    assert upkeep.repair_missing_prices(spark, sf0001, f"{aside}/second", root).isEmpty()


def test_erased_players_do_not_come_back(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    store, as_of = TableStore(spark, sf0001, root), dt.datetime(2026, 7, 1)
    players = store.read("players").collect()
    # Half of the stored players get a login exactly at the limit, or just before it.
    limit = as_of - dt.timedelta(days=730)
    logins = {r.steam_id: limit - dt.timedelta(microseconds=i % 2) for i, r in enumerate(players)}
    gone = {s for s, login in logins.items() if login < limit}
    frame = spark.createDataFrame(list(logins.items()), "steam_id string, login timestamp_ntz")
    store.write_snapshot("players", store.read("players").join(frame, "steam_id").withColumn("last_login", F.col("login")))
    report = {r.table_name: r for r in upkeep.erase_inactive_players(spark, sf0001, as_of, store_root=root).collect()}
    assert report["players"].rows_removed == len(gone) > 0
    assert report["player_games"].rows_removed and report["landed_responses"].rows_removed
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in report.values())
    again = upkeep.erase_inactive_players(spark, sf0001, as_of, store_root=root).collect()
    assert {r.rows_removed for r in again} == {0}
    upkeep.load_new_responses(spark, sf0001, store_root=root)
    for name in ("players", "player_games", "player_wishlist", "wishlist_checks"):
        assert not gone & {r.steam_id for r in store.read(name).select("steam_id").collect()}
