"""Personalised recommendations for every player at once.

Candidates are the best-scored BUY games a player neither owns nor wishes for. Pairing
every player with every BUY game would be quadratic, and cutting the global list to
its top ``pool`` before removing known apps would be wrong. Instead, with ``e`` the
number of known games that fewer than ``pool`` unknown ones precede on the global list, the
player's answer is global rank 1 to ``pool + e`` without those: exactly ``pool`` ranks, which
are joined to the ranked list. The work is ``players x pool`` plus the size of the known
apps that are on the list, linear in the input, and no player's candidates are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import round_even
from dealscope.functions.genres import taxonomy, with_genres
from dealscope.functions.series import numbered_rows
from dealscope.operators.players import LIBRARY_TAXONOMY
from dealscope.operators.prices import latest_price, mean_and_low

AFFINITY_CAP = 2.0
SCORE_WEIGHT, AFFINITY_WEIGHT, PRICE_WEIGHT = 0.6, 4.5, 10.0
MIN_PRICE_FIT = 0.3
THRESHOLD_FACTOR = 1.5
PLAYERS_PER_TASK = 1000     # each has up to ``pool`` candidates, far more than its stored row


def ranked_buy_list(preds: DataFrame, games: DataFrame) -> DataFrame:
    """Stored BUY predictions of catalog games with an appid and a non-placeholder title,
    ranked from 1 by score (NULL last), then game id."""
    catalog = games.filter(F.col("appid").isNotNull() & F.col("title").isNotNull()
                           & (F.col("title") != F.col("id"))).select(
        F.col("id").alias("game_id"), "title", "appid")
    buys = preds.filter(F.col("signal") == "BUY").select("game_id", "score", "reason").join(
        catalog, "game_id", "inner")
    score = F.coalesce(F.col("score"), F.lit(-1).cast("decimal(5,2)"))
    order = [F.col("score").desc_nulls_last(), F.col("game_id").asc()]
    numbered = numbered_rows(buys, order, "r0")
    return numbered.select((F.col("r0") + 1).alias("grank"), "game_id", "title", "appid", "score", "reason")


def recommendation_candidates(players: DataFrame, known: DataFrame, preds: DataFrame,
                              games: DataFrame, prices: DataFrame, pool: int = 100) -> DataFrame:
    """Per player, the first ``pool`` games of the ranked BUY list whose appid the player
    does not know, with price context (0 when absent)."""
    ranked = ranked_buy_list(preds, games)
    # A known game matters only if fewer than ``pool`` unknown ones stand before it.
    place = F.dense_rank().over(Window.partitionBy("steam_id").orderBy("grank"))
    passed = (known.join(ranked.select("appid", "grank"), "appid").select("steam_id", "grank", place.alias("nth"))
              .filter(F.col("grank") - F.col("nth") < pool).groupBy("steam_id")
              .agg(F.collect_set("grank").alias("passed")))
    passed = players.select("steam_id").distinct().join(passed, "steam_id", "left").select(
        "steam_id", F.coalesce("passed", F.array().cast("array<bigint>")).alias("passed")).checkpoint()
    found, most = passed.agg(F.count(F.lit(1)), F.max(F.size("passed"))).first()
    tasks = max(int(passed.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(found // PLAYERS_PER_TASK))
    ranks = F.sequence(F.lit(1).cast("bigint"), (F.size("passed") + pool).cast("bigint"))
    slots = passed.repartition(tasks, "steam_id").select("steam_id", F.posexplode(F.array_except(ranks, "passed")).alias("pos", "grank"))
    context = latest_price(prices, mean_and_low()).select(
        "game_id", F.col("price_usd").alias("cur"), F.col("cut_pct").alias("cut"), "min_price", "avg_price")
    # All players need the same short head of the list, so it goes to the players' tasks.
    head = ranked.filter(F.col("grank") <= pool + (most or 0)).join(context, "game_id", "left")
    out = slots.join(F.broadcast(head), "grank").withColumn("cand_rank", F.col("pos") + 1)
    return out.select(
        "steam_id", F.col("cand_rank").cast("int").alias("cand_rank"), "game_id", "title", "appid",
        F.col("score").cast("double").alias("ml_score"), "reason",
        F.coalesce(F.col("cur").cast("double"), F.lit(0.0)).alias("current_price"),
        F.coalesce(F.col("cut"), F.lit(0)).cast("int").alias("discount_pct"),
        F.coalesce(F.col("min_price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("avg_price"))


def recommend(candidates: DataFrame, weights: DataFrame, sensitivity: DataFrame,
              genre_keywords: DataFrame, limit: int = 24) -> DataFrame:
    """Re-rank candidates by timing score, genre affinity and price fit; first ``limit``.

    ``weights`` is genre_weights (steam_id, weights map); ``sensitivity`` is
    price_sensitivity (steam_id, sensitivity).
    """
    tagged = with_genres(candidates, "title", taxonomy(genre_keywords, LIBRARY_TAXONOMY),
                         out="title_genres")
    rows = (tagged.join(weights.select("steam_id", "weights"), "steam_id", "left")
            .join(sensitivity.select("steam_id", "sensitivity"), "steam_id", "left"))
    w = F.coalesce(F.col("weights"), F.create_map().cast("map<string,double>"))
    personalized = F.size(w) > 0
    matched = F.filter(F.col("title_genres"),
                       lambda g: F.coalesce(F.try_element_at(w, g), F.lit(0.0)) > 0)
    rows = rows.withColumn("personalized", personalized).withColumn("matched_genres", matched)
    affinity = F.least(F.aggregate(F.col("matched_genres"), F.lit(0.0),
                                   lambda acc, g: acc + F.try_element_at(w, g)), F.lit(AFFINITY_CAP))
    threshold = F.col("sensitivity") * THRESHOLD_FACTOR
    price = F.col("current_price")
    price_fit = F.when(F.col("personalized") & (price > 0) & (price > threshold),
                       F.greatest(F.lit(MIN_PRICE_FIT), threshold / price)).otherwise(F.lit(1.0))
    ml = F.coalesce(F.col("ml_score"), F.lit(0.0))
    rows = rows.withColumn("affinity_raw", affinity).withColumn("price_fit", price_fit)
    final = F.when(F.col("personalized"),
                   ml * SCORE_WEIGHT + F.col("affinity_raw") * AFFINITY_WEIGHT + F.col("price_fit") * PRICE_WEIGHT
                   ).otherwise(ml)
    rows = rows.withColumn("final_score", round_even(final, 1))
    reason = F.when(F.size("matched_genres") > 0, F.concat(
        F.lit("Fits your taste in "), F.array_join(F.slice("matched_genres", 1, 2), " and "),
        F.lit(". "), F.coalesce(F.col("reason"), F.lit("")))).otherwise(F.coalesce(F.col("reason"), F.lit("")))
    order = Window.partitionBy("steam_id").orderBy(F.col("final_score").desc(), F.col("cand_rank").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select(
        "steam_id", F.col("rank").cast("int").alias("rank"), "game_id", "title", "ml_score",
        "final_score", round_even(F.col("affinity_raw"), 3).alias("affinity"), "price_fit",
        "matched_genres", "personalized", reason.alias("reason"))


def recommendation_genres(recs: DataFrame, k: int = 4) -> DataFrame:
    """Per player: whether any pick was genre-personalised, and the first k distinct
    matched genres in rank order (at most ``limit`` rows per player are collected)."""
    per = recs.groupBy("steam_id").agg(
        F.max(F.col("personalized") & (F.size("matched_genres") > 0)).alias("personalized"),
        F.array_sort(F.collect_list(F.struct("rank", "matched_genres"))).alias("picks"))
    genres = F.slice(F.array_distinct(F.flatten(F.transform("picks", lambda s: s["matched_genres"]))), 1, k)
    return per.select("steam_id", "personalized", genres.alias("top_genres"))
