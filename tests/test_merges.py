"""Merges of batches into stored tables, on small rows made up for each case."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from dealscope.operators import merges, scoring
from dealscope.operators.catalog import lookup_by_key
from dealscope.plans import sync
from dealscope.plans.store import TableStore
from dealscope.sources import payloads
from dealscope.sources.schemas import (GAME_CATALOG, LANDED_RESPONSES, PLAYER_GAMES, PLAYER_WISHLIST, PLAYERS,
                                       PREDICTION_CACHE, PRICE_HISTORY)
from dealscope.sources.tables import load_price_history
from dealscope.streaming import ingest

OLD, NOW = dt.datetime(2025, 1, 1), dt.datetime(2026, 7, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _responses(spark, *rows):
    """Landed responses from (feed, request key, body), in order of arrival."""
    return spark.createDataFrame([(i, feed, key, None, 200, body if isinstance(body, str) else json.dumps(body),
                                   OLD + dt.timedelta(hours=i)) for i, (feed, key, body) in enumerate(rows)],
                                 LANDED_RESPONSES)


def test_absent_columns_read_their_defaults(spark):
    folder = tempfile.mkdtemp(prefix="prices-") + "/old"
    spark.createDataFrame([(1, "g", OLD)], "id long, game_id string, ts timestamp_ntz").write.parquet(folder)
    spark.createDataFrame([(2, "g", OLD, None, None)], "id long, game_id string, ts timestamp_ntz, cut_pct int, "
                          "shop_name string").write.mode("append").parquet(folder)
    found = load_price_history(spark, folder)
    assert found.columns == PRICE_HISTORY.names
    assert _rows(found.select("id", "cut_pct", "shop_name", "price_usd")) == [
        (1, 0, "Steam", None), (2, None, None, None)]


def test_lookups_ignore_null_and_repeated_keys(spark):
    games = spark.createDataFrame([("a", None, "A", 1, None), ("b", None, "B", None, None)], GAME_CATALOG)
    for keys in ([1, 1, None, 5], spark.createDataFrame([(1,), (1,), (None,), (5,)], "wanted int")):
        assert [r.id for r in lookup_by_key(games, keys, "appid").collect()] == ["a"]


def test_profiles_overwrite_all_but_the_creation_time(spark):
    players = spark.createDataFrame([("a", "Ann", "pic", "url", OLD, OLD), ("b", "Bo", "pic", "url", None, OLD)], PLAYERS)
    profiles = spark.createDataFrame([("a", "Anna", "", None), ("c", "Cy", "new", "home")],
                                     "steam_id string, display_name string, avatar_url string, profile_url string")
    assert _rows(merges.upsert_players(players, profiles, NOW)) == [
        ("a", "Anna", "", None, NOW, OLD), ("b", "Bo", "pic", "url", None, OLD), ("c", "Cy", "new", "home", NOW, NOW)]


def test_the_last_library_row_wins(spark):
    library = spark.createDataFrame([("a", 1, "One", 5, OLD, OLD), ("a", 2, "Two", 5, OLD, OLD)], PLAYER_GAMES)
    batch = spark.createDataFrame(
        [("a", 1, OLD, 2, 0, "late", 9, None), ("a", 1, OLD, 1, 7, "early", 8, NOW),
         ("a", 3, OLD, 1, 0, "first", 1, None), ("a", 3, OLD, 1, 1, "second", 0, None)],
        "steam_id string, appid int, fetched_at timestamp_ntz, response_id long, entry_pos int, game_title string, "
        "playtime_mins int, last_played timestamp_ntz")
    assert _rows(merges.upsert_library(library, batch, NOW)) == [
        ("a", 1, "late", 9, None, NOW), ("a", 2, "Two", 5, OLD, OLD), ("a", 3, "second", 0, None, NOW)]


def _prices(spark, **games):
    """Primary-store rows on consecutive days: game to its list of prices, the regular price being 20."""
    rows = [(g, 61, "Steam", OLD + dt.timedelta(days=n), float(p), int(100 - 5 * p))
            for g, prices in games.items() for n, p in enumerate(prices)]
    frame = spark.createDataFrame(rows, "game_id string, shop_id int, shop_name string, ts timestamp_ntz, "
                                        "price_usd double, cut_pct int").withColumn("regular_usd", F.lit(20))
    frame = frame.withColumn("id", F.monotonically_increasing_id() + 1).withColumn("appid", F.lit(None))
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_HISTORY])


def test_shown_predictions_are_fresh_stored_ones_or_new_scores(spark):
    prices = _prices(spark, stale=[20, 20, 5], fresh=[20, 10, 15], short=[20, 20])
    games = spark.createDataFrame([(g, g, g, None, None) for g in ("stale", "fresh", "short", "bare")], GAME_CATALOG)
    hour = dt.timedelta(hours=1)
    stored = spark.createDataFrame(
        [("stale", None, "WAIT", "old", None, NOW - 6 * hour), ("fresh", None, None, None, None, NOW - 5 * hour)],
        PREDICTION_CACHE)
    scores = {r.game_id: r for r in scoring.rule_scores(scoring.price_features(prices, NOW)).collect()}
    shown = {r.game_id: r for r in scoring.predict_with_cache(games, prices, stored, NOW).collect()}
    assert set(shown) == {"stale", "fresh"}
    new, kept = shown["stale"], shown["fresh"]
    assert (new.score, new.signal, new.from_cache) == (scores["stale"].score, scores["stale"].signal, False)
    assert (kept.score, kept.signal, kept.reason, kept.from_cache) == (0.0, "WAIT", "", True)
    assert [(r.current_price, r.discount_pct, r.min_price, r.avg_price) for r in (new, kept)] == [
        (5.0, 75, 5.0, 15.0), (15.0, 25, 10.0, 15.0)]
    forced = scoring.predict_with_cache(games, prices, stored, NOW, force=True).collect()
    assert {r.game_id: r.from_cache for r in forced} == {"stale": False, "fresh": False}


def test_new_predictions_replace_those_of_their_games(spark):
    stored = spark.createDataFrame([("a", None, "WAIT", "x", None, OLD), ("b", None, "BUY", "y", None, OLD)],
                                   PREDICTION_CACHE)
    scored = scoring.rule_scores(scoring.price_features(_prices(spark, a=[20, 20, 5]), NOW), keep_features=True)
    found = {r.game_id: r for r in scoring.upsert_predictions(stored, scoring.stored_predictions(scored, NOW)).collect()}
    assert (found["b"].signal, found["b"].computed_at) == ("BUY", OLD)
    assert found["a"].computed_at == NOW and float(found["a"].score) == scored.first().score
    assert list(json.loads(found["a"].features)) == scoring.FEATURES


def test_ranked_lists_keep_their_order_and_stop_at_a_page_without_news(spark):
    def entries(*apps):
        return "{" + ",".join(f'"{a}": {{}}' for a in apps) + "}"

    landed = _responses(spark, ("top_list", "top_all_time", entries(9, 3)), ("top_list", "top_two_weeks", "broken"),
                        ("top_list", "top_owned", entries(3, 5)), ("top_list", "catalog_page_0", entries(5, 1)),
                        ("top_list", "catalog_page_1", entries(1, 9)), ("top_list", "catalog_page_2", entries(7)))
    assert _rows(payloads.merge_ranked_lists(landed, 100)) == [(1, 9, "top_all_time"), (2, 3, "top_all_time")]
    whole = [(1, 9, "top_all_time"), (2, 3, "top_all_time"), (3, 5, "top_owned"), (4, 1, "catalog_page_0")]
    assert _rows(payloads.merge_ranked_lists(landed, 101)) == whole


def test_wishlist_report_tells_new_items_from_stored_ones(spark):
    parsed = spark.createDataFrame(
        [(1, "a", OLD, "error", None, None), (2, "a", NOW, "ok", 0, 10), (2, "a", NOW, "ok", 1, 11),
         (3, "b", OLD, "private", None, None), (4, "c", OLD, "ok", None, None)],
        "response_id long, steam_id string, fetched_at timestamp_ntz, status string, item_pos int, appid int")
    wishlist = spark.createDataFrame([("a", 10, None, OLD), ("b", 11, None, OLD)], PLAYER_WISHLIST)
    assert _rows(payloads.wishlist_sync_report(parsed, wishlist)) == [
        ("a", True, 2, 2, 1, False, False), ("b", False, 0, 0, 0, True, True), ("c", True, 0, 0, 0, False, False)]


def test_only_games_that_gain_rows_are_rescored(spark, sf0001):
    store = TableStore(spark, sf0001, tempfile.mkdtemp(prefix="store-"))
    prices = _prices(spark, gains=[20, 20, 5], same=[20, 10, 15], short=[20])
    store.write_snapshot("price_history", prices.filter("price_usd != 5 and game_id != 'short'"))
    # Both stored predictions are fresh; a game that gains rows is scored all the same.
    store.write_snapshot("prediction_cache", spark.createDataFrame(
        [(g, None, "old", "", None, NOW) for g in ("gains", "same")], PREDICTION_CACHE))
    store.append("price_history", prices.filter("price_usd = 5 or game_id = 'short'"))
    checkpoint = tempfile.mkdtemp(prefix="rescore-")
    ingest.run_rescore(spark, store, checkpoint, NOW)
    assert _rows(store.read("prediction_cache").select("game_id", "signal")) == [("gains", "BUY"), ("same", "old")]


def test_orphans_take_the_title_of_their_lookup(spark, sf0001):
    store = TableStore(spark, sf0001, tempfile.mkdtemp(prefix="store-"))
    store.write_snapshot("game_catalog", spark.createDataFrame(
        [("whole", "w", "Whole", 1, OLD), ("named", "n", "named", 2, OLD), ("lost", "l", "lost", None, OLD)],
        GAME_CATALOG))
    store.write_snapshot("price_history", _prices(spark, whole=[20]))
    store.write_snapshot("landed_responses", _responses(
        spark, ("lookup", "2", {"found": True, "game": {"id": "named", "slug": "real", "title": "Real"}})).withColumn(
            "appid", F.lit(2)))
    report = sync.repair_orphan_games(spark, sf0001, NOW, store.root)
    assert _rows(report) == [("lost", "failed", None, None), ("named", "repaired", 2, "Real")]
    assert _rows(store.read("game_catalog")) == [
        ("lost", "l", "lost", None, OLD), ("named", "real", "Real", 2, OLD), ("whole", "w", "Whole", 1, OLD)]
