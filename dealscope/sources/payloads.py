"""Parsers for landed API responses.

``landed_responses`` holds one row per fetched response with its raw JSON ``body``. Each
parser turns one feed into typed rows with built-in JSON functions only: a body or a
nested value is read with ``from_json`` into ``map<string,string>``, which keeps object
keys in payload order and gives every value as its raw JSON text (NULL for JSON null),
so shapes that vary from response to response can be probed column-wise. Malformed
bodies and entries parse to NULL and are skipped; they never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import (PRIMARY_SHOP_ID, PRIMARY_SHOP_NAME, ntz_from_micros,
                                      parse_utc_timestamp)

TEXT_MAP = "map<string,string>"
TEXT_ARRAY = "array<string>"


# Keys probed, in order, for the entry list of an object-shaped price response.
PRICE_ENTRY_KEYS = ["list", "prices", "history"]


def jmap(text: Column) -> Column:
    """A JSON object text as an ordered map of raw value texts; NULL if not an object."""
    return F.from_json(text, TEXT_MAP)


def jarray(text: Column) -> Column:
    """A JSON array text as raw element texts; NULL if not an array."""
    return F.from_json(text, TEXT_ARRAY)


def tcast(value: Column | str, type_name: str) -> Column:
    """Cast that yields NULL instead of failing on a bad value."""
    return (F.col(value) if isinstance(value, str) else value).try_cast(type_name)


def is_object_text(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def is_array_text(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def falsy(text: Column) -> Column:
    """Whether a raw JSON value is falsy: null, "", {}, [], false or a zero number."""
    return (text.isNull() | text.isin("", "{}", "[]", "false")
            | F.coalesce(tcast(text, "double") == 0, F.lit(False)))


#: Follows the value when a text is checked to be one JSON value.
_END = "end of body"


def valid_json(text: Column) -> Column:
    """``text`` if it is exactly one JSON value, else NULL. Spark's parsers stop after the
    first value, so the text is read as the first element of an array that must reach its end."""
    parts = jarray(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when((F.size(parts) == 2) & (F.get(parts, 1) == _END), text)


def json_string(value: Column, path: str) -> Column:
    """The string at ``path`` of a parsed JSON value; NULL for any other type."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def feed(responses: DataFrame, name: str, ok_only: bool = True) -> DataFrame:
    """Responses of one feed; a body that is not valid JSON becomes NULL."""
    rows = responses.filter(F.col("feed") == name).withColumn("body", valid_json(F.col("body")))
    return rows.filter(F.col("http_status") == 200) if ok_only else rows


def latest_per(responses: DataFrame, key: str = "request_key") -> DataFrame:
    """The latest response per key: largest fetched_at, then response_id."""
    newest = responses.groupBy(key).agg(F.max(F.struct("fetched_at", "response_id")).alias("__m"))
    return responses.join(newest.select(key, F.col("__m.response_id").alias("response_id")),
                          [key, "response_id"], "left_semi")


# ---------------------------------------------------------------------------------------
# Price history


def _amount(raw: Column, inner: Column) -> Column:
    """Amount of ``{"amount": x}`` (``inner`` is its amount text) or a bare number; falsy
    means 0; otherwise NULL when it is not a number (which skips the entry)."""
    value = F.when(is_object_text(raw), F.when(falsy(inner), F.lit("0")).otherwise(inner)).otherwise(raw)
    return F.when(falsy(raw), F.lit(0.0)).otherwise(tcast(value, "double"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the scan yields fewer partitions:
    parsing large bodies is CPU-bound, and one big file would otherwise be parsed by one
    task. Scans that already have enough partitions are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "response_id")
    return df


def _price_entries(m: Column, body: Column) -> Column:
    """Raw entry texts: the array body itself, or for an object ``m`` the first truthy of
    its list / prices / history values, else its first non-empty array value in key order."""
    named = None
    for key in reversed(PRICE_ENTRY_KEYS):
        v = m[key]
        named = F.when(~falsy(v), v) if named is None else F.when(~falsy(v), v).otherwise(named)
    arrays = F.filter(F.map_values(m), lambda v: is_array_text(v) & (v != "[]"))
    chosen = F.when(is_array_text(body), body).otherwise(
        F.coalesce(named, F.try_element_at(arrays, F.lit(1))))
    return jarray(chosen)


def parse_price_payloads(responses: DataFrame, primary_id: int = PRIMARY_SHOP_ID,
                         primary_name: str = PRIMARY_SHOP_NAME) -> DataFrame:
    """One typed primary-store price row per valid entry of the price_history feed.

    Entries that are not objects, lack a truthy timestamp, have a bad timestamp or
    amount, or an explicit NULL shop name are skipped; other shops are dropped. Each
    JSON value is parsed once, in its own projection.
    """
    bodies = spread(feed(responses, "price_history")).select(
        "response_id", F.col("request_key").alias("game_id"), "appid", "body",
        jmap(F.col("body")).alias("m"))
    rows = bodies.select(
        "response_id", "game_id", "appid",
        F.posexplode(_price_entries(F.col("m"), F.col("body"))).alias("entry_pos", "entry"))
    rows = rows.select("response_id", "entry_pos", "game_id", "appid",
                       jmap(F.col("entry")).alias("e")).filter(F.col("e").isNotNull())
    deal_raw = F.col("e")["deal"]
    rows = rows.select("*", F.when(falsy(deal_raw), F.create_map().cast(TEXT_MAP))
                       .otherwise(jmap(deal_raw)).alias("deal"))

    def pick(key: str) -> Column:
        dv = F.col("deal")[key]
        return F.when(~falsy(dv), dv).otherwise(F.col("e")[key])

    raw = rows.select(
        "response_id", "entry_pos", "game_id", "appid", F.col("deal").isNull().alias("bad_deal"),
        F.col("e")["timestamp"].alias("ts_raw"), pick("shop").alias("shop_raw"),
        pick("price").alias("price_raw"), pick("regular").alias("regular_raw"),
        F.when(F.map_contains_key(F.col("deal"), "cut"), F.col("deal")["cut"])
         .otherwise(F.col("e")["cut"]).alias("cut_raw"))
    shop_raw = F.col("shop_raw")
    shop_is_obj = ~falsy(shop_raw) & is_object_text(shop_raw)
    staged = raw.select(
        "*", shop_is_obj.alias("shop_obj"),
        F.when(shop_is_obj, jmap(shop_raw)).alias("shop"),
        F.when(is_object_text(F.col("price_raw")), jmap(F.col("price_raw"))["amount"]).alias("price_inner"),
        F.when(is_object_text(F.col("regular_raw")), jmap(F.col("regular_raw"))["amount"]).alias("regular_inner"))
    shop = F.col("shop")
    shop_id_raw = tcast(shop["id"], "int")
    shop_id = F.when(falsy(shop_raw), F.lit(None).cast("int")).when(
        F.col("shop_obj"), shop_id_raw).otherwise(F.lit(primary_id))
    has_name = F.coalesce(F.map_contains_key(shop, "name"), F.lit(False))
    shop_name = F.when(F.col("shop_obj") & has_name, shop["name"]).otherwise(F.lit("Steam"))
    name_is_null = F.col("shop_obj") & has_name & shop["name"].isNull()
    other_shop = F.col("shop_obj") & ~(
        F.coalesce(shop_id_raw == primary_id, F.lit(False))
        | F.coalesce(F.lower(F.coalesce(shop["name"], F.lit(""))).contains(primary_name), F.lit(False)))
    cut_raw = F.col("cut_raw")
    cut = F.when(falsy(cut_raw), F.lit(0)).otherwise(tcast(tcast(cut_raw, "double"), "int"))
    ts_raw = F.col("ts_raw")
    ts = F.when(~falsy(ts_raw), parse_utc_timestamp(ts_raw))
    parsed = staged.select(
        "response_id", F.col("entry_pos").cast("int").alias("entry_pos"), "game_id", "appid",
        ts.alias("ts"),
        tcast(_amount(F.col("price_raw"), F.col("price_inner")), "decimal(10,2)").alias("price_usd"),
        tcast(_amount(F.col("regular_raw"), F.col("regular_inner")), "decimal(10,2)").alias("regular_usd"),
        cut.alias("cut_pct"),
        shop_id.alias("shop_id"), shop_name.alias("shop_name"),
        (F.col("bad_deal") | name_is_null | other_shop).alias("__skip"))
    kept = parsed.filter(~F.col("__skip") & F.col("ts").isNotNull() & F.col("price_usd").isNotNull()
                         & F.col("regular_usd").isNotNull() & F.col("cut_pct").isNotNull())
    return kept.select(
        "response_id", "entry_pos", "game_id", "appid", "ts", "price_usd", "regular_usd",
        F.col("cut_pct").cast("int"), F.col("shop_id").cast("int"), "shop_name")


# ---------------------------------------------------------------------------------------
# Catalog


def parse_catalog_lookups(responses: DataFrame) -> DataFrame:
    """Found games of appid lookups whose id, slug and title are all strings."""
    rows = feed(responses, "lookup").select(
        "response_id", F.coalesce(F.col("appid"), tcast("request_key", "int")).alias("appid"),
        F.try_parse_json("body").alias("v"), "fetched_at")
    value = F.col("v")
    found = F.try_variant_get(value, "$.found", "variant")
    game = {name: json_string(value, f"$.game.{key}").alias(name)
            for name, key in (("game_id", "id"), ("slug", "slug"), ("title", "title"))}
    return (rows.filter((F.schema_of_variant(found) == "BOOLEAN")
                        & F.try_variant_get(value, "$.found", "boolean"))
            .select("response_id", "appid", *game.values(), "fetched_at")
            .dropna(subset=list(game)))


def parse_catalog_info(responses: DataFrame) -> DataFrame:
    """Title and slug of game-info responses with fallbacks to the name field and the id."""
    body = F.col("body")
    first = F.get(jarray(body), 0)
    record = F.when(is_object_text(body), jmap(body)).when(
        is_array_text(body) & is_object_text(first), jmap(first))
    rows = feed(responses, "info").select(
        "response_id", F.col("request_key").alias("game_id"), record.alias("r"), "fetched_at").filter(
        F.col("r").isNotNull() & (F.size("r") > 0))

    def present(key: str) -> Column:
        v = F.col("r")[key]
        return F.when(v.isNotNull() & (v != ""), v)

    title = F.coalesce(present("title"), present("name"))
    return rows.select(
        "response_id", "game_id", F.coalesce(title, F.col("game_id")).alias("title"),
        F.coalesce(present("slug"), F.col("game_id")).alias("slug"),
        title.isNotNull().alias("title_found"), "fetched_at")


# ---------------------------------------------------------------------------------------
# Store offers

_DEAL = ("shop struct<id:int,name:string>, price struct<amount:double>, regular struct<amount:double>, "
         "cut double, url string, drm string")


def parse_store_offers(responses: DataFrame) -> DataFrame:
    """One row per shop deal of current-offer responses, all shops, with defaults.

    Items and deals that are not objects are skipped; each is parsed on its own, so that one
    of them never costs the others."""
    body = F.col("body")
    items = jarray(F.when(is_array_text(body), body).otherwise(jmap(body)["list"]))
    deals = F.flatten(F.transform(F.filter(items, is_object_text), lambda item: F.coalesce(
        F.filter(jarray(jmap(item)["deals"]), is_object_text), F.array().cast(TEXT_ARRAY))))
    rows = feed(responses, "store_offers").select(
        "response_id", F.col("request_key").alias("game_id"), "fetched_at",
        F.posexplode(deals).alias("deal_pos", "deal")).withColumn("d", F.from_json("deal", _DEAL))
    d = F.col("d")
    return rows.select(
        "response_id", F.col("deal_pos").cast("int").alias("deal_pos"), "game_id", "fetched_at",
        d["shop"]["id"].alias("shop_id"), F.coalesce(d["shop"]["name"], F.lit("Unknown")).alias("shop_name"),
        F.coalesce(d["price"]["amount"], F.lit(0.0)).alias("price_usd"),
        F.coalesce(d["regular"]["amount"], F.lit(0.0)).alias("regular_usd"),
        F.coalesce(tcast(d["cut"], "int"), F.lit(0)).alias("cut_pct"),
        F.coalesce(d["url"], F.lit("")).alias("url"), F.coalesce(d["drm"], F.lit("[]")).alias("drm"))


def rank_store_offers(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """Offers of each game's latest store_offers response ranked by price (ties in payload
    order), with the best offer marked and the number of offers."""
    latest = latest_per(feed(responses, "store_offers", ok_only=False)).select("response_id")
    rows = offers.join(latest, "response_id", "left_semi")
    w = Window.partitionBy("game_id").orderBy(F.col("price_usd").asc(), F.col("deal_pos").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).withColumn(
        "store_count", F.count(F.lit(1)).over(Window.partitionBy("game_id")))
    return ranked.select("game_id", F.col("rank").cast("int").alias("rank"), "shop_id", "shop_name",
                         "price_usd", "regular_usd", "cut_pct", "url", (F.col("rank") == 1).alias("is_best"),
                         F.col("store_count").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Players


#: The last second of the year 9999; later play times are not times.
LAST_SECOND = 253_402_300_799


def parse_owned_games(responses: DataFrame) -> DataFrame:
    """Library rows of owned-games responses; entries without a usable appid are dropped."""
    games = jarray(jmap(jmap(F.col("body"))["response"])["games"])
    rows = feed(responses, "owned_games").select(
        "response_id", F.col("request_key").alias("steam_id"), "fetched_at",
        F.posexplode(games).alias("entry_pos", "g"))
    g = jmap(F.col("g"))
    appid = tcast(tcast(g["appid"], "double"), "int")
    played = tcast(g["rtime_last_played"], "bigint")
    title = F.when(F.map_contains_key(g, "name"), g["name"]).otherwise(
        F.concat(F.lit("App "), appid.cast("string")))
    playtime = F.when(F.map_contains_key(g, "playtime_forever"), tcast(
        tcast(g["playtime_forever"], "double"), "int")).otherwise(F.lit(0))
    out = rows.select(
        "response_id", F.col("entry_pos").cast("int").alias("entry_pos"), "steam_id",
        appid.alias("appid"), title.alias("game_title"), playtime.alias("playtime_mins"),
        F.when(played.between(1, LAST_SECOND), ntz_from_micros(played * 1_000_000)).alias("last_played"),
        "fetched_at", g.isNotNull().alias("__obj"))
    return out.filter(F.col("__obj") & F.col("appid").isNotNull() & (F.col("appid") != 0)).drop("__obj")


def parse_wishlists(responses: DataFrame) -> DataFrame:
    """Status (ok, private, error) of each wishlist response and its items in key order;
    a response without items gives one row with NULL item fields."""
    body = F.col("body")
    m = jmap(body)
    is_obj = m.isNotNull()
    is_arr = jarray(body).isNotNull()
    status = (F.when(F.col("http_status") == 403, "private")
              .when(F.col("http_status") != 200, "error")
              .when(is_obj | is_arr, "ok").otherwise("error"))
    items = F.when((F.col("http_status") == 200) & is_obj,
                   F.filter(F.map_entries(m), lambda kv: is_object_text(kv["value"])))
    rows = feed(responses, "wishlist", ok_only=False).select(
        "response_id", F.col("request_key").alias("steam_id"), "fetched_at", status.alias("status"),
        F.posexplode_outer(items).alias("item_pos", "kv"))
    value = jmap(F.col("kv")["value"])
    key = F.col("kv")["key"]
    title = F.when(F.map_contains_key(value, "name"), value["name"]).otherwise(F.concat(F.lit("App "), key))
    return rows.select(
        "response_id", "steam_id", "status", F.col("item_pos").cast("int").alias("item_pos"),
        tcast(key, "int").alias("appid"), F.when(F.col("kv").isNotNull(), title).alias("title"),
        "fetched_at")


def _first_player(body: Column) -> Column:
    return jmap(F.get(jarray(jmap(jmap(body)["response"])["players"]), 0))


def has_player(body: Column) -> Column:
    """Whether a player-summary body describes a player."""
    return F.coalesce(F.size(_first_player(body)) > 0, F.lit(False))


def parse_player_summaries(responses: DataFrame) -> DataFrame:
    """Profile rows of player-summary responses; defaults when there is no player."""
    player = F.when(F.col("http_status") == 200, _first_player(F.col("body")))
    rows = feed(responses, "player_summary", ok_only=False).select(
        "response_id", F.col("request_key").alias("steam_id"), player.alias("p"), "fetched_at")
    has = F.col("p").isNotNull() & (F.size("p") > 0)

    def field(key: str, default: Column) -> Column:
        return F.when(has & F.map_contains_key(F.col("p"), key), F.col("p")[key]).otherwise(default)

    return rows.select(
        "response_id", "steam_id",
        field("personaname", F.concat(F.lit("User "), F.col("steam_id"))).alias("display_name"),
        field("avatarfull", F.lit("")).alias("avatar_url"),
        field("profileurl", F.lit("")).alias("profile_url"), "fetched_at")


def wishlist_sync_report(parsed: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Per player's latest wishlist response: the outcome a sync reports."""
    latest = latest_per(parsed.select("response_id", "steam_id", "fetched_at").distinct(), "steam_id")
    rows = parsed.join(latest.select("response_id"), "response_id", "left_semi")
    stored = wishlist.select("steam_id", "appid").distinct().withColumn("__stored", F.lit(True))
    rows = rows.join(stored, ["steam_id", "appid"], "left")
    per = rows.groupBy("steam_id").agg(
        F.first("status").alias("status"), F.count("item_pos").alias("items"),
        F.count(F.when(F.col("item_pos").isNotNull() & F.col("__stored").isNull(), F.lit(1))).alias("new"))
    ok = F.col("status") == "ok"
    return per.select(
        "steam_id", ok.alias("synced"),
        F.when(ok, F.col("items")).otherwise(0).cast("bigint").alias("items_found"),
        F.when(ok, F.col("items")).otherwise(0).cast("bigint").alias("items_imported"),
        F.when(ok, F.col("new")).otherwise(0).cast("bigint").alias("new_rows"),
        (F.col("status") == "private").alias("private_profile"), (~ok).alias("error"))


# ---------------------------------------------------------------------------------------
# Popularity lists and search

TOP_LISTS = ["top_all_time", "top_two_weeks", "top_owned"]
CATALOG_PAGES = [f"catalog_page_{i}" for i in range(10)]
SMALL_TARGET = 100


def merge_ranked_lists(responses: DataFrame, target: int) -> DataFrame:
    """Ordered distinct appids from the popularity lists, then catalog pages, cut at
    ``target``. Up to ``SMALL_TARGET`` only the all-time list is used. A failed list is
    skipped; paging stops at the first page that failed, is empty or adds no new appid."""
    sources = [TOP_LISTS[0]] if target <= SMALL_TARGET else TOP_LISTS + CATALOG_PAGES
    n_lists = 1 if target <= SMALL_TARGET else len(TOP_LISTS)
    order = F.create_map(*[x for i, s in enumerate(sources) for x in (F.lit(s), F.lit(i))])
    lists = latest_per(feed(responses, "top_list", ok_only=False).filter(F.col("request_key").isin(sources)))
    keys = F.when(F.col("http_status") == 200, F.json_object_keys("body"))
    entries = lists.select(
        F.col("request_key").alias("source"), order[F.col("request_key")].alias("src"),
        F.posexplode(keys).alias("pos", "key")).select(
        "source", "src", "pos", tcast("key", "int").alias("appid")).filter(F.col("appid").isNotNull())
    first = entries.groupBy("appid").agg(F.min(F.struct("src", "pos", "source")).alias("f")).select(
        "appid", F.col("f.src").alias("src"), F.col("f.pos").alias("pos"), F.col("f.source").alias("source"))
    # Pages that added at least one appid; the first page index not among them stops paging.
    adding = first.filter(F.col("src") >= n_lists).agg(F.collect_set("src").alias("adding"))
    stop = adding.select(F.aggregate(
        F.sequence(F.lit(n_lists), F.lit(len(sources))), F.lit(None).cast("int"),
        lambda acc, i: F.when(acc.isNull() & ~F.array_contains("adding", i), i).otherwise(acc)).alias("stop"))
    kept = first.join(F.broadcast(stop), F.col("src") < F.col("stop"), "inner")
    top = kept.orderBy("src", "pos").limit(target)
    return top.select(F.row_number().over(Window.orderBy("src", "pos")).cast("int").alias("rank"),
                      "appid", "source")


def enrich_search_results(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Ordered title-search hits with id, slug and title, plus the local appid."""
    hits = F.transform(F.filter(jarray(F.col("body")), is_object_text), lambda hit: F.from_json(
        hit, "id string, slug string, title string, type string"))
    complete = F.filter(hits, lambda h: h["id"].isNotNull() & h["slug"].isNotNull() & h["title"].isNotNull())
    rows = (feed(responses, "search").filter(F.length(F.trim(F.col("request_key"))) >= 2)
            .filter(is_array_text(F.col("body")))
            .select("response_id", F.col("request_key").alias("query"),
                    F.posexplode(complete).alias("hit_pos", "h")))
    catalog = games.select(F.col("id").alias("game_id"), "appid")
    out = rows.select("response_id", "query", F.col("hit_pos").cast("int").alias("hit_pos"),
                      F.col("h.id").alias("game_id"), F.col("h.slug").alias("slug"),
                      F.col("h.title").alias("title"), F.coalesce(F.col("h.type"), F.lit("game")).alias("type"))
    return out.join(catalog, "game_id", "left").select(
        "response_id", "query", "hit_pos", "game_id", "slug", "title", "type", "appid")
