"""Jobs: recommendation candidates, personalised recommendations and their genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import players as player_ops
from dealscope.operators import recommend as ops
from dealscope.plans.prices import primary_prices
from dealscope.sources.tables import Tables


def recommendation_candidates(spark: SparkSession, base: str, pool: int = 100) -> DataFrame:
    t = Tables(spark, base)
    known = player_ops.known_apps(t.player_games, t.player_wishlist)
    return ops.recommendation_candidates(t.players, known, t.prediction_cache, t.game_catalog,
                                         primary_prices(spark, base), pool)


def recommend_games(spark: SparkSession, base: str, limit: int = 24, pool: int = 100) -> DataFrame:
    t = Tables(spark, base)
    prices = primary_prices(spark, base)
    known = player_ops.known_apps(t.player_games, t.player_wishlist)
    cands = ops.recommendation_candidates(t.players, known, t.prediction_cache, t.game_catalog, prices, pool)
    weights = player_ops.genre_weights(t.player_games, t.genre_keywords)
    sens = player_ops.price_sensitivity(t.players, t.player_games, t.game_catalog, prices)
    return ops.recommend(cands, weights, sens, t.genre_keywords, limit)


def recommendation_genres(spark: SparkSession, base: str, limit: int = 24) -> DataFrame:
    return ops.recommendation_genres(recommend_games(spark, base, limit))
