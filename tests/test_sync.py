"""Merge and sync jobs: idempotent reruns, nothing deleted, ids above the stored maximum."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from dealscope.operators.players import wishlist_attention
from dealscope.plans import sync
from dealscope.plans.store import TableStore
from dealscope.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_append_prices_is_idempotent_with_new_ids(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    added = sync.append_prices(spark, sf001, root).collect()
    assert len(added) > 0
    store = TableStore(spark, sf001, root)
    history = store.read("price_history")
    stored_max = Tables(spark, sf001).price_history.agg(F.max("id")).collect()[0][0]
    new_ids = history.filter(F.col("id") > stored_max).count()
    assert new_ids == len(added)
    keys = history.select("game_id", "ts", F.coalesce("shop_id", F.lit(-1)).alias("s"))
    new_keys = keys.join(history.filter(F.col("id") > stored_max).select(
        "game_id", "ts", F.coalesce("shop_id", F.lit(-1)).alias("s")), ["game_id", "ts", "s"])
    assert new_keys.count() == len(added)
    assert sync.append_prices(spark, sf001, root).count() == 0


def test_sync_by_appid_rerun_inserts_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    first = sync.sync_games_by_appid(spark, sf001, store_root=root).collect()
    store = TableStore(spark, sf001, root)
    catalog, n_prices = _rows(store.read("game_catalog")), store.read("price_history").count()
    second = sync.sync_games_by_appid(spark, sf001, store_root=root).collect()
    assert sum(r.rows_inserted for r in second) == 0
    assert {r.appid: r.status for r in first} == {r.appid: r.status for r in second}
    assert _rows(store.read("game_catalog")) == catalog
    assert store.read("price_history").count() == n_prices
    statuses = {r.status for r in first}
    assert statuses <= {"ok", "no_history", "not_found"}


def test_sync_top_games_report_and_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    first = sync.sync_top_games(spark, sf001, target=500, store_root=root).collect()[0]
    second = sync.sync_top_games(spark, sf001, target=500, store_root=root).collect()[0]
    assert second.rows_inserted == 0
    assert first.games_synced == len(first.synced_appids)
    assert first.synced_appids == second.synced_appids


def test_library_and_wishlist_never_lose_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    before = Tables(spark, sf001)
    lib = sync.upsert_library(spark, sf001, store_root=root)
    assert before.player_games.select("steam_id", "appid").subtract(lib.select("steam_id", "appid")).count() == 0
    sync.append_wishlist(spark, sf001, store_root=root)
    wish = TableStore(spark, sf001, root).read("player_wishlist")
    assert before.player_wishlist.select("steam_id", "appid").subtract(wish.select("steam_id", "appid")).count() == 0
    assert wish.groupBy("steam_id", "appid").count().filter("count > 1").count() == 0


def test_refresh_keeps_fresh_cache_unless_forced(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    stored = Tables(spark, sf001).prediction_cache
    report = sync.refresh_predictions(spark, sf001, scope="libraries", store_root=root).collect()[0]
    assert report.errors == 0 and report.ok > 0
    after = TableStore(spark, sf001, root).read("prediction_cache")
    fresh = stored.filter(F.col("computed_at") > F.expr("TIMESTAMP_NTZ '2026-06-30 18:00:00'"))
    kept = fresh.join(after, ["game_id", "computed_at"], "left_semi").count()
    assert kept == fresh.count()


def test_purge_twice_removes_nothing_the_second_time(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    first = sync.purge_other_stores(spark, sf001, store_root=root).collect()[0]
    second = sync.purge_other_stores(spark, sf001, store_root=root).collect()[0]
    assert first.rows_removed > 0 and second.rows_removed == 0
    assert second.rows_before == first.rows_after


def test_games_added_by_id_get_a_creation_time(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    as_of = dt.datetime(2026, 7, 1)
    ids = spark.createDataFrame([("made-up-id",), (None,)], "game_id string")
    report = sync.sync_games_by_id(spark, sf001, ids, as_of, root).collect()
    assert [(r.game_id, r.created, r.status) for r in report] == [("made-up-id", True, "no_history")]
    game = TableStore(spark, sf001, root).read("game_catalog").filter("id = 'made-up-id'").first()
    assert (game.title, game.created_at) == ("made-up-id", as_of)
    assert not sync.sync_games_by_id(spark, sf001, ids, as_of, root).first().created


def test_games_outside_the_catalog_are_scored(spark, sf001):
    store = TableStore(spark, sf001, tempfile.mkdtemp(prefix="store-"))
    first = sync.primary_store_prices(store.read("price_history")).groupBy("game_id").count().filter(
        "count >= 3").orderBy("game_id").first().game_id
    store.write_snapshot("game_catalog", store.read("game_catalog").filter(F.col("id") != first))
    games = spark.createDataFrame([(first,), (first,), ("unknown",)], "game_id string")
    for force in (True, False):  # the second time, the stored score is fresh
        scored = sync._store_scores(store, games, dt.datetime(2026, 7, 1), force).collect()
        assert [tuple(r) for r in scored] == [(first, not force)]
    stored = store.read("prediction_cache").filter(F.col("game_id") == first).collect()
    assert [r.computed_at for r in stored] == [dt.datetime(2026, 7, 1)]


def test_attention_flags_cover_all_games_of_an_app(spark):
    # Made-up rows: one app with two catalog games, of which only the second is on sale.
    rows = [("p", 1, 1, 20.0, 0, 10.0, "BUY"), ("p", 1, 2, 10.0, 50, 10.0, None), ("p", 2, 3, 0.0, 0, 0.0, None)]
    priced = spark.createDataFrame(rows, "steam_id string, appid int, pos int, current_price double, "
                                         "discount_pct int, all_time_low double, signal string")
    assert sorted(tuple(r) for r in wishlist_attention(priced).collect()) == [
        ("p", 1, True, True, True, True), ("p", 2, False, False, False, False)]
