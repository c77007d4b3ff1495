"""Declared schemas of the stored tables.

Columns with a default carry it as Parquet existence default, so files written before the
column existed read with the default instead of NULL, inside the scan, file by file.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _default(sql_literal: str) -> dict[str, str]:
    return {"EXISTS_DEFAULT": sql_literal, "CURRENT_DEFAULT": sql_literal}


NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

GAME_CATALOG = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("slug", T.StringType()),
    T.StructField("title", T.StringType(), False),
    T.StructField("appid", T.IntegerType()),
    T.StructField("created_at", NTZ),
])

PRICE_HISTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("game_id", T.StringType(), False),
    T.StructField("appid", T.IntegerType()),
    T.StructField("ts", NTZ, False),
    T.StructField("price_usd", MONEY, False),
    T.StructField("regular_usd", MONEY),
    T.StructField("cut_pct", T.IntegerType(), True, _default("0")),
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("shop_name", T.StringType(), True, _default("'Steam'")),
])

PREDICTION_CACHE = T.StructType([
    T.StructField("game_id", T.StringType(), False),
    T.StructField("score", T.DecimalType(5, 2)),
    T.StructField("signal", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("features", T.StringType()),
    T.StructField("computed_at", NTZ),
])

PLAYERS = T.StructType([
    T.StructField("steam_id", T.StringType(), False),
    T.StructField("display_name", T.StringType()),
    T.StructField("avatar_url", T.StringType()),
    T.StructField("profile_url", T.StringType()),
    T.StructField("last_login", NTZ),
    T.StructField("created_at", NTZ),
])

PLAYER_GAMES = T.StructType([
    T.StructField("steam_id", T.StringType(), False),
    T.StructField("appid", T.IntegerType(), False),
    T.StructField("game_title", T.StringType()),
    T.StructField("playtime_mins", T.IntegerType(), True, _default("0")),
    T.StructField("last_played", NTZ),
    T.StructField("synced_at", NTZ),
])

PLAYER_WISHLIST = T.StructType([
    T.StructField("steam_id", T.StringType(), False),
    T.StructField("appid", T.IntegerType(), False),
    T.StructField("game_title", T.StringType()),
    T.StructField("added_at", NTZ),
])

LANDED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("request_key", T.StringType(), False),
    T.StructField("appid", T.IntegerType()),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", NTZ, False),
])

WISHLIST_CHECKS = T.StructType([
    T.StructField("steam_id", T.StringType(), False),
    T.StructField("appid", T.IntegerType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("all_time_low", T.DoubleType()),
    T.StructField("signal", T.StringType()),
])

GENRE_KEYWORDS = T.StructType([
    T.StructField("taxonomy", T.StringType(), False),
    T.StructField("genre_rank", T.IntegerType(), False),
    T.StructField("genre", T.StringType(), False),
    T.StructField("keyword", T.StringType(), False),
])

# The landed responses that an intake run has merged into the other tables.
APPLIED_RESPONSES = T.StructType([T.StructField("response_id", T.LongType(), False)])

TABLES: dict[str, T.StructType] = {
    "game_catalog": GAME_CATALOG,
    "price_history": PRICE_HISTORY,
    "prediction_cache": PREDICTION_CACHE,
    "players": PLAYERS,
    "player_games": PLAYER_GAMES,
    "player_wishlist": PLAYER_WISHLIST,
    "landed_responses": LANDED_RESPONSES,
    "applied_responses": APPLIED_RESPONSES,
    "wishlist_checks": WISHLIST_CHECKS,
    "genre_keywords": GENRE_KEYWORDS,
}

PRICE_COLUMNS = [f.name for f in PRICE_HISTORY.fields]
