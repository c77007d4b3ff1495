"""Jobs: player libraries, wishlists, genre profiles and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import players as ops
from dealscope.plans.prices import primary_prices
from dealscope.sources.tables import Tables


def library_with_prices(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.library_with_prices(t.player_games, t.game_catalog, primary_prices(spark, base))


def wishlist_with_prices(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.wishlist_with_prices(t.player_wishlist, t.game_catalog, primary_prices(spark, base),
                                    t.prediction_cache)


def wishlist_attention(spark: SparkSession, base: str) -> DataFrame:
    return ops.wishlist_attention(wishlist_with_prices(spark, base))


def wishlist_alerts(spark: SparkSession, base: str) -> DataFrame:
    return ops.wishlist_alerts(wishlist_with_prices(spark, base))


def known_apps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.known_apps(t.player_games, t.player_wishlist)


def owned_flags(spark: SparkSession, base: str) -> DataFrame:
    """Ownership of every wished (player, app) pair."""
    t = Tables(spark, base)
    return ops.owned_flags(t.player_wishlist, t.player_games)


def library_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.library_stats(t.players, t.player_games, t.game_catalog)


def savings_estimate(spark: SparkSession, base: str) -> DataFrame:
    return ops.savings_estimate(library_with_prices(spark, base))


def price_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.price_sensitivity(t.players, t.player_games, t.game_catalog, primary_prices(spark, base))


def tag_genres(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.tag_genres(t.game_catalog, t.genre_keywords)


def primary_genre(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.primary_genre(t.player_games, t.genre_keywords)


def most_played(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return ops.most_played(Tables(spark, base).player_games, k)


def genre_weights(spark: SparkSession, base: str, cap: int = 200) -> DataFrame:
    t = Tables(spark, base)
    return ops.genre_weights(t.player_games, t.genre_keywords, cap)


def genre_share(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base)
    return ops.genre_share(t.player_games, t.genre_keywords, k)


def player_insights(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.player_insights(t.players, t.player_games, t.game_catalog, primary_prices(spark, base),
                               t.genre_keywords)


def sync_backlog(spark: SparkSession, base: str) -> DataFrame:
    """The apps to sync next: known to players, but without recent prices."""
    t = Tables(spark, base)
    return ops.sync_backlog(t.player_games, t.player_wishlist, t.game_catalog, primary_prices(spark, base))


def wishlist_waiting_gain(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.wishlist_waiting_gain(t.player_wishlist, t.game_catalog, primary_prices(spark, base))
