"""Jobs that merge landed responses into the stored tables.

Every job reads the current state through a :class:`TableStore` and writes the next
state there: a new snapshot folder for upserts, a new append folder for inserts. Running
a job again on its own output changes nothing (merges are idempotent). Reports are
returned as DataFrames; counts are Spark aggregates, never driver loops over keys. What is
parsed or scored is written once when several steps need it, as parsing takes the longest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF, ts_literal
from dealscope.operators import merges, scoring
from dealscope.operators.catalog import catalog_listing, ingest_summary, orphan_games
from dealscope.operators.prices import primary_store_prices
from dealscope.plans.store import TableStore, staged
from dealscope.sources import payloads as parse

AsOf = str | _dt.datetime


def _store(spark: SparkSession, base: str, root: str | None) -> TableStore:
    return TableStore(spark, base, root)


def _one_row(*parts: DataFrame) -> DataFrame:
    out = parts[0].withColumn("__one", F.lit(0))
    for p in parts[1:]:
        out = out.join(p.withColumn("__one", F.lit(0)), "__one", "inner")
    return out.drop("__one")


# ---------------------------------------------------------------------------------------
# Merges of one feed


def upsert_games(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                 store_root: str | None = None) -> DataFrame:
    """Merge every parsed appid lookup into the catalog; write and return the next state."""
    store = _store(spark, base, store_root)
    updates = parse.parse_catalog_lookups(store.read("landed_responses"))
    nxt = merges.upsert_games(store.read("game_catalog"), updates, as_of)
    return store.write_snapshot("game_catalog", nxt)


def append_price_rows(store: TableStore, batch: DataFrame, order: list[str]) -> DataFrame:
    """Append the batch rows with unseen keys (first arrival wins) to the stored price
    history with ids above the current maximum; returns the appended rows read back."""
    first = staged(merges.first_prices(batch, order))
    new = merges.unseen_prices(store.read("price_history", near=first), first, order)
    return store.append("price_history", merges.with_new_ids(new, store.highest_id("price_history"), order))


def append_prices(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Append every parsed price payload row with a new key; returns the rows added."""
    store = _store(spark, base, store_root)
    batch = parse.parse_price_payloads(store.read("landed_responses"))
    added = append_price_rows(store, batch, ["response_id", "entry_pos"])
    return added.select(*merges.APPENDED_PRICE_COLUMNS)


def latest_profiles(responses: DataFrame) -> DataFrame:
    """Each player's profile by their latest summary response."""
    latest = parse.latest_per(parse.feed(responses, "player_summary", ok_only=False))
    return parse.parse_player_summaries(latest)


def upsert_players(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                   store_root: str | None = None) -> DataFrame:
    """Merge each player's latest profile response; write and return the next state."""
    store = _store(spark, base, store_root)
    profiles = latest_profiles(store.read("landed_responses"))
    return store.write_snapshot("players", merges.upsert_players(store.read("players"), profiles, as_of))


def record_player_login(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                        store_root: str | None = None) -> DataFrame:
    """Login step: the latest profile of every player with a summary response is merged
    into players, with login time ``as_of`` and the first creation time kept."""
    return upsert_players(spark, base, as_of, store_root)


def upsert_library(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                   store_root: str | None = None) -> DataFrame:
    """Merge every parsed owned-games row (last write wins); write and return the next state."""
    store = _store(spark, base, store_root)
    batch = staged(parse.parse_owned_games(store.read("landed_responses")))
    return store.write_snapshot("player_games", merges.upsert_library(store.read("player_games"), batch, as_of))


def append_wishlist(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                    store_root: str | None = None) -> DataFrame:
    """Insert parsed wishlist items not yet stored; returns the inserted rows."""
    store = _store(spark, base, store_root)
    items = parse.parse_wishlists(store.read("landed_responses"))
    new = merges.new_wishlist_rows(store.read("player_wishlist"), items, as_of)
    return store.append("player_wishlist", new)


def purge_other_stores(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Remove other stores' rows from the history; report counts before, after, removed."""
    store = _store(spark, base, store_root)
    before = store.read("price_history")
    after = store.write_snapshot("price_history", merges.purge_other_stores(before))
    counts = _one_row(before.agg(F.count(F.lit(1)).alias("rows_before")),
                      after.agg(F.count(F.lit(1)).alias("rows_after")))
    return counts.select("rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


# ---------------------------------------------------------------------------------------
# Sync runs


def _lookup_key() -> F.Column:
    return F.coalesce(F.col("appid"), F.col("request_key").try_cast("int"))


def _sync_appids(store: TableStore, responses: DataFrame, appids: DataFrame,
                 as_of: AsOf) -> DataFrame:
    """Resolve, upsert and append prices for ``appids`` (one column ``appid``); writes
    the catalog snapshot and the price append. Returns appid, status, game_id, rows_inserted."""
    lookups = parse.feed(responses, "lookup", ok_only=False).withColumn("lookup_appid", _lookup_key())
    latest_lookup = parse.latest_per(lookups, "lookup_appid").drop("lookup_appid")
    found = parse.parse_catalog_lookups(latest_lookup)
    wanted = appids.select("appid").filter(F.col("appid").isNotNull()).distinct()
    resolved = staged(wanted.join(found.select("appid", "game_id", "slug", "title", "fetched_at", "response_id"),
                                  "appid", "left"))
    updates = resolved.filter(F.col("game_id").isNotNull())
    store.write_snapshot("game_catalog", merges.upsert_games(store.read("game_catalog"), updates, as_of))

    price_feed = parse.latest_per(parse.feed(responses, "price_history", ok_only=False))
    parsed = parse.parse_price_payloads(price_feed).drop("appid")
    batch = staged(parsed.join(updates.select("game_id", "appid"), "game_id", "inner"))
    order = ["response_id", "entry_pos", "appid"]
    added = append_price_rows(store, batch, order)
    parsed_n = batch.groupBy("appid").agg(F.count(F.lit(1)).alias("parsed"))
    added_n = added.groupBy("appid").agg(F.count(F.lit(1)).alias("added"))
    out = resolved.select("appid", "game_id").join(parsed_n, "appid", "left").join(added_n, "appid", "left")
    status = (F.when(F.col("game_id").isNull(), "not_found")
              .when(F.coalesce(F.col("parsed"), F.lit(0)) == 0, "no_history").otherwise("ok"))
    return out.select("appid", status.alias("status"), "game_id",
                      F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("rows_inserted"))


def sync_games_by_appid(spark: SparkSession, base: str, appids: DataFrame | None = None,
                        as_of: AsOf = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Sync each requested appid (default: every appid with a lookup response)."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    if appids is None:
        appids = parse.feed(responses, "lookup", ok_only=False).select(_lookup_key().alias("appid"))
    return _sync_appids(store, responses, appids, as_of)


def sync_top_games(spark: SparkSession, base: str, target: int = 100, as_of: AsOf = DEFAULT_AS_OF,
                   store_root: str | None = None) -> DataFrame:
    """Discover popular appids, sync each, and report the run in one row."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    ranked = parse.merge_ranked_lists(responses, target)
    per = _sync_appids(store, responses, ranked.select("appid"), as_of)
    return ingest_summary(per.join(ranked.select("appid", "rank"), "appid", "inner"))


def sync_games_by_id(spark: SparkSession, base: str, ids: DataFrame | None = None,
                     as_of: AsOf = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Add placeholders for unknown provider ids, apply landed info titles and append
    their parsed prices without appid; report per id."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    if ids is None:
        ids = parse.feed(responses, "price_history", ok_only=False).select(F.col("request_key").alias("game_id"))
    wanted = ids.select("game_id").filter(F.col("game_id").isNotNull()).distinct()
    games = store.read("game_catalog")
    created = wanted.join(games.select(F.col("id").alias("game_id")), "game_id", "left_anti")
    placeholders = created.select(F.col("game_id").alias("id"), F.col("game_id").alias("slug"),
                                  F.col("game_id").alias("title"), F.lit(None).cast("int").alias("appid"),
                                  ts_literal(as_of).alias("created_at"))
    info = parse.parse_catalog_info(parse.latest_per(parse.feed(responses, "info", ok_only=False)))
    updates = info.join(wanted, "game_id", "left_semi").select(
        "game_id", "slug", "title", F.lit(None).cast("int").alias("appid"), "fetched_at", "response_id")
    nxt = merges.upsert_games(games.unionByName(placeholders), updates, as_of)
    store.write_snapshot("game_catalog", nxt)

    price_feed = parse.latest_per(parse.feed(responses, "price_history", ok_only=False))
    batch = staged(parse.parse_price_payloads(price_feed).join(wanted, "game_id", "left_semi")
                   .withColumn("appid", F.lit(None).cast("int")))
    added = append_price_rows(store, batch, ["response_id", "entry_pos"])
    parsed_n = batch.groupBy("game_id").agg(F.count(F.lit(1)).alias("parsed"))
    added_n = added.groupBy("game_id").agg(F.count(F.lit(1)).alias("added"))
    out = (wanted.join(created.withColumn("created", F.lit(True)), "game_id", "left")
           .join(parsed_n, "game_id", "left").join(added_n, "game_id", "left"))
    return out.select(
        "game_id", F.coalesce(F.col("created"), F.lit(False)).alias("created"),
        F.when(F.coalesce(F.col("parsed"), F.lit(0)) == 0, "no_history").otherwise("ok").alias("status"),
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("rows_inserted"))


def _store_scores(store: TableStore, games: DataFrame, as_of: AsOf, force: bool) -> DataFrame:
    """Score ``games`` (column game_id) with at least 3 primary rows, in the catalog or not.

    A fresh stored prediction is reused unless forced; new ones are stored. Returns
    game_id, from_cache of the scored games."""
    prices = primary_store_prices(store.read("price_history"))
    stored = store.read("prediction_cache")
    features = scoring.price_features(
        prices.join(games.select("game_id").distinct(), "game_id", "left_semi"), as_of)
    fresh = scoring.fresh_predictions(stored, as_of).filter(F.lit(not force)).select(
        "game_id", F.lit(True).alias("hit"))
    scored = staged(scoring.rule_scores(features, keep_features=True).join(fresh, "game_id", "left").withColumn(
        "from_cache", F.coalesce("hit", F.lit(False))))
    new_rows = scoring.stored_predictions(scored.filter(~F.col("from_cache")), as_of)
    store.write_snapshot("prediction_cache", scoring.upsert_predictions(stored, new_rows))
    return scored.select("game_id", "from_cache")


def sync_player_library(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                        store_root: str | None = None) -> DataFrame:
    """Merge each player's latest owned-games response into the library and score the
    tracked owned games with enough history."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    latest = parse.latest_per(parse.feed(responses, "owned_games", ok_only=False))
    batch = staged(parse.parse_owned_games(latest))
    library = store.write_snapshot("player_games", merges.upsert_library(store.read("player_games"), batch, as_of))
    synced = batch.groupBy("steam_id").agg(F.count(F.lit(1)).alias("games_synced"))
    owned = library.join(synced.select("steam_id"), "steam_id", "left_semi").select("steam_id", "appid")
    catalog = store.read("game_catalog").filter(F.col("appid").isNotNull()).select(
        F.col("id").alias("game_id"), "appid")
    owned_games = owned.join(catalog, "appid", "inner")
    scored = _store_scores(store, owned_games.select("game_id"), as_of, force=False)
    per = (owned_games.join(scored, "game_id", "inner").groupBy("steam_id")
           .agg(F.count_distinct("game_id").alias("predictions_ok")))
    players = latest.select(F.col("request_key").alias("steam_id")).distinct()
    out = players.join(synced, "steam_id", "left").join(per, "steam_id", "left")
    return out.select("steam_id", F.col("games_synced").isNotNull().alias("synced"),
                      F.coalesce(F.col("games_synced"), F.lit(0)).cast("bigint").alias("games_synced"),
                      F.coalesce(F.col("predictions_ok"), F.lit(0)).cast("bigint").alias("predictions_ok"))


def sync_player_wishlist(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                         store_root: str | None = None) -> DataFrame:
    """Report and insert each player's latest wishlist, sync every wished appid and
    force-rescore the games that gained price rows."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    latest = parse.latest_per(parse.feed(responses, "wishlist", ok_only=False))
    items = staged(parse.parse_wishlists(latest))
    stored = store.read("player_wishlist")
    report = parse.wishlist_sync_report(items, stored)
    store.append("player_wishlist", merges.new_wishlist_rows(stored, items, as_of))
    wished = items.filter((F.col("status") == "ok") & F.col("appid").isNotNull()).select("steam_id", "appid")
    per_app = _sync_appids(store, responses, wished.select("appid"), as_of)
    gained = per_app.filter(F.col("rows_inserted") > 0).select("appid", "game_id")
    scored = _store_scores(store, gained.select("game_id"), as_of, force=True)
    rescored = (wished.join(gained.join(scored, "game_id", "left_semi"), "appid", "inner").groupBy("steam_id")
                .agg(F.count_distinct("game_id").alias("rescored")))
    return report.join(rescored, "steam_id", "left").withColumn(
        "rescored", F.coalesce(F.col("rescored"), F.lit(0)).cast("bigint"))


def repair_orphan_games(spark: SparkSession, base: str, as_of: AsOf = DEFAULT_AS_OF,
                        store_root: str | None = None) -> DataFrame:
    """Repair games with a placeholder title or no appid from history appids, lookups and
    info responses; report each attempt."""
    store = _store(spark, base, store_root)
    responses = store.read("landed_responses")
    games = store.read("game_catalog")
    cands = orphan_games(games, store.read("price_history")).select(
        "game_id", F.coalesce(F.col("appid"), F.col("recovered_appid")).alias("appid"))
    lookups = parse.feed(responses, "lookup", ok_only=False).withColumn("lookup_appid", _lookup_key())
    by_lookup = parse.parse_catalog_lookups(parse.latest_per(lookups, "lookup_appid").drop("lookup_appid")).select(
        "appid", F.col("title").alias("l_title"), F.col("slug").alias("l_slug"))
    by_info = parse.parse_catalog_info(parse.latest_per(parse.feed(responses, "info", ok_only=False))).select(
        "game_id", F.col("title").alias("i_title"), F.col("slug").alias("i_slug"))
    rows = cands.join(by_lookup, "appid", "left").join(by_info, "game_id", "left")
    use_lookup = F.col("l_title").isNotNull()
    title = F.when(use_lookup, F.col("l_title")).otherwise(F.col("i_title"))
    slug = F.when(use_lookup, F.col("l_slug")).otherwise(F.col("i_slug"))
    ok = title.isNotNull() & (title != "") & (title != F.col("game_id"))
    attempts = rows.select("game_id", "appid", title.alias("title"), slug.alias("slug"), ok.alias("ok"))
    updates = attempts.filter("ok").select(
        "game_id", "slug", "title", "appid", F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(0).cast("bigint").alias("response_id"))
    store.write_snapshot("game_catalog", merges.upsert_games(games, updates, as_of))
    return attempts.select("game_id", F.when(F.col("ok"), "repaired").otherwise("failed").alias("status"),
                           F.col("appid").cast("int").alias("appid"),
                           F.when(F.col("ok"), F.col("title")).alias("title"))


def refresh_predictions(spark: SparkSession, base: str, scope: str = "top", limit: int = 200,
                        force: bool = False, as_of: AsOf = DEFAULT_AS_OF,
                        store_root: str | None = None) -> DataFrame:
    """Score the top listed games (``scope='top'``) or every game in players' libraries
    (``scope='libraries'``), reusing fresh cached predictions unless forced; count outcomes."""
    store = _store(spark, base, store_root)
    games = store.read("game_catalog")
    prices = primary_store_prices(store.read("price_history"))
    if scope == "top":
        chosen = catalog_listing(games, prices, limit, 0).select(F.col("id").alias("game_id"))
    elif scope == "libraries":
        owned = store.read("player_games").select("appid").distinct()
        chosen = games.join(owned, "appid", "left_semi").select(F.col("id").alias("game_id"))
    else:
        raise ValueError("scope must be 'top' or 'libraries'")
    scored = _store_scores(store, chosen, as_of, force)
    counts = _one_row(scored.agg(F.count(F.lit(1)).alias("ok")),
                      chosen.distinct().agg(F.count(F.lit(1)).alias("chosen")))
    return counts.select(F.col("ok").cast("bigint"), (F.col("chosen") - F.col("ok")).cast("bigint").alias("skipped"),
                         F.lit(0).cast("bigint").alias("errors"))
