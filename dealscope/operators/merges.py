"""Merges of parsed batches into stored tables; each returns the table's next state
(or the rows to append). Order-dependent rules ("last write wins", "first arrival wins")
use an explicit arrival order, never the arbitrary row kept by ``dropDuplicates``.

Appends to the price history never shuffle the stored history: stored keys are first
narrowed to the batch's keys with a semi join whose small side (the batch) Spark can
broadcast, and only those hits are anti-joined against the batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.expr import (DEFAULT_AS_OF, PRIMARY_SHOP_ID, PRIMARY_SHOP_NAME,
                                      shop_order, ts_literal)
from dealscope.functions.series import numbered_rows

PRICE_KEY = ["game_id", "ts", "shop_key"]
#: The order of price rows among landed responses.
ARRIVAL = ["response_id", "entry_pos"]
APPENDED_PRICE_COLUMNS = ["game_id", "appid", "ts", "price_usd", "regular_usd", "cut_pct",
                          "shop_id", "shop_name"]


def upsert_games(games: DataFrame, updates: DataFrame,
                 as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge catalog updates ``(game_id, slug, title, appid, fetched_at, response_id)``:
    new ids are inserted, the last update's slug and title win, a stored appid stays and
    a missing one takes the first non-NULL update appid; created_at is kept."""
    arrival = [F.col("fetched_at"), F.col("response_id")]
    per = updates.groupBy("game_id").agg(
        F.max(F.struct(*arrival, F.col("slug"), F.col("title"))).alias("last"),
        F.min(F.when(F.col("appid").isNotNull(), F.struct(*arrival, F.col("appid")))).alias("first_app"))
    per = per.select(F.col("game_id").alias("id"), F.col("last.slug").alias("u_slug"),
                     F.col("last.title").alias("u_title"), F.col("first_app.appid").alias("u_appid"),
                     F.lit(True).alias("updated"))
    merged = games.withColumn("stored", F.lit(True)).join(per, "id", "full_outer")
    upd = F.coalesce(F.col("updated"), F.lit(False))
    return merged.select(
        "id",
        F.when(upd, F.col("u_slug")).otherwise(F.col("slug")).alias("slug"),
        F.when(upd, F.col("u_title")).otherwise(F.col("title")).alias("title"),
        F.coalesce(F.col("appid"), F.col("u_appid")).cast("int").alias("appid"),
        F.when(F.col("stored"), F.col("created_at")).otherwise(ts_literal(as_of)).alias("created_at"))


def first_prices(batch: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The first row of ``batch`` for each key: game_id, ts and shop_id with NULL as -1.

    NULL shop ids become -1 and rows without game, time or price are dropped. ``order`` is
    the batch's arrival order."""
    order = order or ARRIVAL
    rows = (batch.filter(F.col("game_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("price_usd").isNotNull())
            .withColumn("shop_id", shop_order("shop_id")).withColumn("shop_key", F.col("shop_id")))
    rest = [c for c in APPENDED_PRICE_COLUMNS if c not in PRICE_KEY and c not in order]
    first = rows.groupBy(*PRICE_KEY).agg(
        F.min(F.struct(*[F.col(c) for c in order + rest])).alias("r"))
    return first.select(*PRICE_KEY, *[F.col(f"r.{c}").alias(c) for c in order + rest])


def unseen_prices(history: DataFrame, first: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Those of the ``first_prices`` whose key is not stored. ``history`` needs to hold only
    the stored rows of their months."""
    stored = history.select("game_id", "ts", shop_order("shop_id").alias("shop_key"))
    hits = stored.join(first.select(*PRICE_KEY), PRICE_KEY, "left_semi")
    new = first.join(hits, PRICE_KEY, "left_anti")
    return new.select(*APPENDED_PRICE_COLUMNS, *(order or ARRIVAL))


def first_arrivals(streamed: DataFrame) -> DataFrame:
    """Of streamed price rows with the same game, time and shop, the first to have arrived."""
    key = ["game_id", "ts", "shop_id"]
    rest = [c for c in streamed.columns if c not in key and c not in ARRIVAL]
    first = streamed.groupBy(*key).agg(F.min(F.struct(*ARRIVAL, *rest)).alias("r"))
    return first.select(*key, "r.*")


def earlier_than_streamed(rows: DataFrame, streamed: DataFrame) -> DataFrame:
    """``rows`` without those whose key a streamed row of the same or an earlier place has."""
    known = streamed.groupBy(F.col("game_id").alias("k_game"), F.col("ts").alias("k_ts"),
                             F.col("shop_id").alias("k_shop")).agg(
        F.min(F.struct(*ARRIVAL)).alias("k_arrival"))
    return rows.join(known, (F.col("game_id") == F.col("k_game")) & (F.col("ts") == F.col("k_ts"))
                     & (F.col("shop_id") == F.col("k_shop"))
                     & (F.col("k_arrival") <= F.struct(*ARRIVAL)), "left_anti")


def with_new_ids(rows: DataFrame, highest: int, order: list[str]) -> DataFrame:
    """Assign price-history ids above ``highest``, in arrival order."""
    numbered = numbered_rows(rows, [F.col(c).asc() for c in order], "__pos")
    return numbered.withColumn("id", F.col("__pos") + F.lit(highest + 1).cast("bigint")).drop("__pos")


def upsert_players(players: DataFrame, profiles: DataFrame,
                   as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite profile fields and login time of profiled players; keep created_at (as_of
    for new players). ``profiles`` has one row per steam_id."""
    p = profiles.select("steam_id", F.col("display_name").alias("p_name"),
                        F.col("avatar_url").alias("p_avatar"), F.col("profile_url").alias("p_url"),
                        F.lit(True).alias("profiled"))
    merged = players.withColumn("stored", F.lit(True)).join(p, "steam_id", "full_outer")
    hit = F.coalesce(F.col("profiled"), F.lit(False))
    now = ts_literal(as_of)
    return merged.select(
        "steam_id",
        F.when(hit, F.col("p_name")).otherwise(F.col("display_name")).alias("display_name"),
        F.when(hit, F.col("p_avatar")).otherwise(F.col("avatar_url")).alias("avatar_url"),
        F.when(hit, F.col("p_url")).otherwise(F.col("profile_url")).alias("profile_url"),
        F.when(hit, now).otherwise(F.col("last_login")).alias("last_login"),
        F.when(F.col("stored"), F.col("created_at")).otherwise(now).alias("created_at"))


def upsert_library(library: DataFrame, batch: DataFrame,
                   as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The last batch row per (steam_id, appid), in (fetched_at, response_id, entry_pos)
    order, replaces title, playtime and last played; other rows stay. Nothing is deleted."""
    last = batch.groupBy("steam_id", "appid").agg(F.max(F.struct(
        "fetched_at", "response_id", "entry_pos", "game_title", "playtime_mins", "last_played")).alias("r"))
    new = last.select("steam_id", "appid", F.col("r.game_title").alias("game_title"),
                      F.col("r.playtime_mins").alias("playtime_mins"),
                      F.col("r.last_played").alias("last_played"), ts_literal(as_of).alias("synced_at"))
    kept = library.join(new.select("steam_id", "appid"), ["steam_id", "appid"], "left_anti")
    return kept.unionByName(new.select(*library.columns))


def new_wishlist_rows(wishlist: DataFrame, items: DataFrame,
                      as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Items (status ok, non-NULL appid) not yet stored, once each, with the title of the
    first item in (fetched_at, response_id, item_pos) order and added_at = as_of."""
    ok = items.filter((F.col("status") == "ok") & F.col("appid").isNotNull())
    first = ok.groupBy("steam_id", "appid").agg(
        F.min(F.struct("fetched_at", "response_id", "item_pos", "title")).alias("r"))
    rows = first.select("steam_id", "appid", F.col("r.title").alias("game_title"),
                        ts_literal(as_of).alias("added_at"))
    return rows.join(wishlist.select("steam_id", "appid"), ["steam_id", "appid"], "left_anti")


def is_other_store(primary_id: int = PRIMARY_SHOP_ID, name: str = PRIMARY_SHOP_NAME) -> F.Column:
    """Both shop fields known and neither names the primary store."""
    return (F.col("shop_id").isNotNull() & F.col("shop_name").isNotNull()
            & (F.col("shop_id") != primary_id) & ~F.lower(F.col("shop_name")).contains(name))


def purge_other_stores(history: DataFrame) -> DataFrame:
    """The history without rows of other stores; rows with a NULL shop field survive."""
    return history.filter(~is_other_store())


def lacks_price() -> F.Column:
    """A price of 0 that stands for a missing one: the game is neither free nor fully discounted."""
    return F.coalesce((F.col("price_usd") == 0) & (F.col("regular_usd") > 0)
                      & (F.coalesce("cut_pct", F.lit(0)) < 100), F.lit(False))
