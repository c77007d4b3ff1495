"""Player analytics: priced libraries and wishlists, genre profiles, savings, alerts.

Per-game price summaries are aggregated before they are joined to libraries, so the
price history is never fanned out by owners. Per-player top-k rankings use
``row_number() <= k``, which Spark plans as a group limit applied before the shuffle
as well as after it, so a collector account with a huge library sends at most k rows
per input partition. Taste profiles keep most of each library, so they deal the libraries
out to tasks of bounded size instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.genres import taxonomy, with_genres, with_primary_genre
from dealscope.functions.expr import DEFAULT_AS_OF, round_even, round_half_up, shop_order, ts_literal
from dealscope.functions.series import dealt_by, ordered_positions
from dealscope.operators.prices import latest_price

LIBRARY_TAXONOMY = "library"
INSIGHT_TAXONOMY = "insight"
DEFAULT_SENSITIVITY = 20.0


def game_price_summary(prices: DataFrame) -> DataFrame:
    """Per game: min and mean price (unrounded doubles), max cut (0 if NULL) and row count."""
    return prices.groupBy("game_id").agg(
        F.min("price_usd").cast("double").alias("min_price"),
        (F.sum("price_usd").cast("double") / F.count(F.lit(1))).alias("avg_price"),
        F.coalesce(F.max("cut_pct"), F.lit(0)).cast("int").alias("max_discount"),
        F.count(F.lit(1)).alias("total_records"))


def _catalog_by_appid(games: DataFrame) -> DataFrame:
    return games.filter(F.col("appid").isNotNull()).select("appid", F.col("id").alias("game_id"))


def library_with_prices(library: DataFrame, games: DataFrame, prices: DataFrame) -> DataFrame:
    """Every owned game with each catalog game of its appid and that game's price summary,
    numbered per player by playtime (desc), appid, game id (NULL first)."""
    rows = (library.join(_catalog_by_appid(games), "appid", "left")
            .join(game_price_summary(prices), "game_id", "left"))
    play = F.coalesce(F.col("playtime_mins"), F.lit(-1))
    order = [play.desc(), F.col("appid").asc(), F.col("game_id").asc_nulls_first()]
    buckets = [(play, False), (F.floor(F.col("appid") / 1024), True)]
    numbered = ordered_positions(rows, ["steam_id"], order, buckets, "pos0")
    return numbered.select(
        "steam_id", (F.col("pos0") + 1).cast("int").alias("pos"), "appid", "game_title",
        "playtime_mins", "last_played", "game_id",
        F.coalesce(F.col("min_price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("max_discount"), F.lit(0)).cast("int").alias("max_discount"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint").alias("total_records"))


def wishlist_with_prices(wishlist: DataFrame, games: DataFrame, prices: DataFrame,
                         preds: DataFrame) -> DataFrame:
    """Every wished game with current price, cut, all-time low, mean price and stored score,
    numbered per player by score (NULL as 0) and cut descending, then appid and game id."""
    latest = latest_price(prices).select("game_id", F.col("price_usd").alias("cur"),
                                         F.col("cut_pct").alias("cut"))
    summary = game_price_summary(prices).select("game_id", "min_price", "avg_price")
    rows = (wishlist.join(_catalog_by_appid(games), "appid", "left")
            .join(latest, "game_id", "left").join(summary, "game_id", "left")
            .join(preds.select("game_id", "score", "signal"), "game_id", "left"))
    score0 = F.coalesce(F.col("score"), F.lit(0).cast("decimal(5,2)"))
    cut0 = F.coalesce(F.col("cut"), F.lit(0))
    order = [score0.desc(), cut0.desc(), F.col("appid").asc(), F.col("game_id").asc_nulls_first()]
    numbered = ordered_positions(rows, ["steam_id"], order, [(F.floor(score0), False)], "pos0")
    return numbered.select(
        "steam_id", (F.col("pos0") + 1).cast("int").alias("pos"), "appid", "game_title", "added_at",
        "game_id", F.coalesce(F.col("cur").cast("double"), F.lit(0.0)).alias("current_price"),
        cut0.cast("int").alias("discount_pct"),
        F.coalesce(F.col("min_price"), F.lit(0.0)).alias("all_time_low"),
        F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("avg_price"),
        F.col("score").cast("double").alias("score"), "signal")


def _at_low(ratio: float) -> Column:
    cur, low = F.col("current_price"), F.col("all_time_low")
    return (cur > 0) & (low > 0) & (cur <= low * ratio)


def _first_per_pair(df: DataFrame) -> DataFrame:
    """One row per (steam_id, appid): the best-placed one when an appid maps to several
    catalog games."""
    w = Window.partitionBy("steam_id", "appid").orderBy("pos")
    return df.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).drop("__n")


def wishlist_attention(priced: DataFrame, low_ratio: float = 1.05) -> DataFrame:
    """Per wished app: on sale, marked BUY, at the all-time low, and worth checking (sale or
    BUY). A flag holds if it does for any catalog game with the appid."""
    flags = priced.groupBy("steam_id", "appid").agg(
        F.max(F.col("discount_pct") > 0).alias("on_sale"),
        F.max(F.coalesce(F.col("signal") == "BUY", F.lit(False))).alias("is_buy"),
        F.max(_at_low(low_ratio)).alias("at_low"))
    return flags.withColumn("worth_checking", F.col("on_sale") | F.col("is_buy"))


def alert_type(low_ratio: float = 1.05, deep_cut: int = 50) -> Column:
    """all_time_low, else buy_signal (BUY with a deep cut), else big_sale, else NULL."""
    buy = F.coalesce(F.col("signal") == "BUY", F.lit(False))
    return (F.when(_at_low(low_ratio), "all_time_low")
            .when(buy & (F.col("discount_pct") >= deep_cut), "buy_signal")
            .when(F.col("discount_pct") >= deep_cut, "big_sale"))


def wishlist_alerts(priced: DataFrame, low_ratio: float = 1.05, deep_cut: int = 50) -> DataFrame:
    """At most one alert per wished app, with the prices that triggered it."""
    alerts = priced.withColumn("alert_type", alert_type(low_ratio, deep_cut)).filter(
        F.col("alert_type").isNotNull())
    return _first_per_pair(alerts).select("steam_id", "appid", "alert_type", "current_price",
                                          "discount_pct", "all_time_low", "signal")


def known_apps(library: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Owned rows followed by wished rows, duplicates kept, with their source."""
    return (library.select("steam_id", "appid", F.lit("owned").alias("source"))
            .unionByName(wishlist.select("steam_id", "appid", F.lit("wished").alias("source"))))


def owned_flags(pairs: DataFrame, library: DataFrame) -> DataFrame:
    """For each distinct (steam_id, appid) pair, whether the library has it."""
    owned = library.select("steam_id", "appid").distinct().withColumn("__own", F.lit(True))
    return (pairs.select("steam_id", "appid").distinct().join(owned, ["steam_id", "appid"], "left")
            .select("steam_id", "appid", F.coalesce(F.col("__own"), F.lit(False)).alias("owned")))


def library_stats(players: DataFrame, library: DataFrame, games: DataFrame) -> DataFrame:
    """Per player: library rows (catalog fan-out included), hours played (1 decimal) and
    rows found in the catalog; zeros without a library."""
    rows = library.join(_catalog_by_appid(games), "appid", "left")
    per = rows.groupBy("steam_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("playtime_mins").alias("mins"),
        F.count("game_id").alias("tracked"))
    return players.select("steam_id").join(per, "steam_id", "left").select(
        "steam_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_games"),
        round_even(F.coalesce(F.col("mins"), F.lit(0)).cast("double") / 60, 1).alias("total_hours"),
        F.coalesce(F.col("tracked"), F.lit(0)).cast("bigint").alias("tracked_games"))


def savings_estimate(priced_library: DataFrame) -> DataFrame:
    """Per player with a library: the sum of mean minus lowest price, and the count, over
    owned games that were ever discounted."""
    ok = ((F.col("min_price") != 0) & (F.col("avg_price") != 0)
          & (F.col("avg_price") > F.col("min_price")) & (F.col("max_discount") > 0))
    return priced_library.groupBy("steam_id").agg(
        F.coalesce(F.sum(F.when(ok, F.col("avg_price") - F.col("min_price"))), F.lit(0.0)).alias("saved"),
        F.count(F.when(ok, F.lit(1))).cast("bigint").alias("games_on_sale"))


def price_sensitivity(players: DataFrame, library: DataFrame, games: DataFrame,
                      prices: DataFrame, default: float = DEFAULT_SENSITIVITY) -> DataFrame:
    """Per player: mean positive regular price over every primary row of every owned game;
    ``default`` when nothing was played or there is no such row. Sums per game are
    aggregated first, then joined to libraries."""
    per_game = (prices.filter(F.col("regular_usd") > 0).groupBy("game_id")
                .agg(F.sum("regular_usd").alias("reg_sum"), F.count(F.lit(1)).alias("reg_n")))
    owned = library.join(_catalog_by_appid(games), "appid", "inner").join(per_game, "game_id", "inner")
    sums = owned.groupBy("steam_id").agg(F.sum("reg_sum").alias("s"), F.sum("reg_n").alias("n"))
    played = (library.filter(F.col("playtime_mins") > 0).select("steam_id").distinct()
              .withColumn("__played", F.lit(True)))
    out = players.select("steam_id").join(played, "steam_id", "left").join(sums, "steam_id", "left")
    value = F.when(F.col("__played") & (F.col("n") > 0), F.col("s").cast("double") / F.col("n"))
    return out.select("steam_id", F.coalesce(value, F.lit(default)).alias("sensitivity"))


def tag_genres(games: DataFrame, genre_keywords: DataFrame, tax: str = LIBRARY_TAXONOMY) -> DataFrame:
    """Every genre of the taxonomy whose keyword occurs in the lower-cased title."""
    return with_genres(games.select("id", "title"), "title", taxonomy(genre_keywords, tax))


def primary_genre(library: DataFrame, genre_keywords: DataFrame, tax: str = INSIGHT_TAXONOMY) -> DataFrame:
    """The first matching genre of the taxonomy for each owned game, else Other."""
    return with_primary_genre(library.select("steam_id", "appid", "game_title"), "game_title",
                              taxonomy(genre_keywords, tax))


def _top_played(library: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("steam_id").orderBy(F.col("playtime_mins").desc(), F.col("appid").asc())
    return (library.filter(F.col("playtime_mins") > 0).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def most_played(library: DataFrame, k: int = 3) -> DataFrame:
    """Each player's k most played games (playtime > 0), ties by appid."""
    return _top_played(library, k).select("steam_id", F.col("rank").cast("int").alias("rank"),
                                          "appid", "game_title", "playtime_mins")


def genre_weights(library: DataFrame, genre_keywords: DataFrame, cap: int = 200,
                  tax: str = LIBRARY_TAXONOMY) -> DataFrame:
    """Taste profile over each player's ``cap`` most played games: minutes per genre over
    the largest genre's minutes (3 decimals), total hours and distinct lower-cased titles."""
    played = library.select("steam_id", "appid", "game_title", "playtime_mins")
    top = _top_played(dealt_by(played, library.count(), "steam_id"), cap).drop("rank")
    tagged = with_genres(top, "game_title", taxonomy(genre_keywords, tax))
    base = top.groupBy("steam_id").agg(
        (F.sum("playtime_mins").cast("double") / 60).alias("total_hours"),
        F.array_sort(F.collect_set(F.lower(F.col("game_title")))).alias("titles"))
    per_genre = (tagged.select("steam_id", "playtime_mins", F.explode("genres").alias("genre"))
                 .groupBy("steam_id", "genre").agg(F.sum("playtime_mins").alias("mins")))
    top_mins = F.max("mins").over(Window.partitionBy("steam_id"))
    weights = (per_genre.withColumn("w", round_even(F.col("mins") / top_mins, 3))
               .groupBy("steam_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("genre", "w"))).alias("weights")))
    empty = F.create_map().cast("map<string,double>")
    return base.join(weights, "steam_id", "left").select(
        "steam_id", F.coalesce(F.col("weights"), empty).alias("weights"), "total_hours", "titles")


def genre_share(library: DataFrame, genre_keywords: DataFrame, k: int = 5,
                tax: str = INSIGHT_TAXONOMY) -> DataFrame:
    """Each player's top k primary genres by played minutes, with rounded hours and the
    percent of all played minutes."""
    played = library.filter(F.col("playtime_mins") > 0).select("steam_id", "appid", "game_title",
                                                               "playtime_mins")
    tagged = with_primary_genre(played, "game_title", taxonomy(genre_keywords, tax))
    per = tagged.groupBy("steam_id", "genre").agg(F.sum("playtime_mins").alias("mins"))
    w = Window.partitionBy("steam_id").orderBy(F.col("mins").desc(), F.col("genre").asc())
    total = F.sum("mins").over(Window.partitionBy("steam_id"))
    ranked = per.withColumn("total", total).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "steam_id", F.col("rank").cast("int").alias("rank"), "genre",
        round_half_up(F.col("mins") / 60).cast("bigint").alias("hours"),
        round_half_up(F.col("mins") / F.col("total") * 100).cast("int").alias("pct"))


def player_insights(players: DataFrame, library: DataFrame, games: DataFrame, prices: DataFrame,
                    genre_keywords: DataFrame) -> DataFrame:
    """A dashboard row per player: library stats, savings, top genre and top game."""
    stats = library_stats(players, library, games)
    savings = savings_estimate(library_with_prices(library, games, prices))
    top_genre = (genre_share(library, genre_keywords, k=1)
                 .select("steam_id", F.col("genre").alias("top_genre"), F.col("pct").alias("top_genre_pct")))
    top_game = most_played(library, k=1).select("steam_id", F.col("game_title").alias("top_game"))
    out = (stats.join(savings, "steam_id", "left").join(top_genre, "steam_id", "left")
           .join(top_game, "steam_id", "left"))
    return out.select(
        "steam_id", "total_games", "total_hours", "tracked_games",
        F.coalesce(F.col("saved"), F.lit(0.0)).alias("saved"),
        F.coalesce(F.col("games_on_sale"), F.lit(0)).cast("bigint").alias("games_on_sale"),
        "top_genre", "top_genre_pct", "top_game")


def sync_backlog(library: DataFrame, wishlist: DataFrame, games: DataFrame, prices: DataFrame,
                 as_of: str | _dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Apps that players own or wish for whose prices are missing or older than ``days``.

    ``status`` is untracked (no catalog game), no_prices or stale; ``players`` counts each
    player once for an app."""
    waiting = (library.select("steam_id", "appid").unionByName(wishlist.select("steam_id", "appid"))
               .distinct().groupBy("appid").agg(F.count(F.lit(1)).alias("players")))
    newest = prices.groupBy("game_id").agg(F.max("ts").alias("ts"))
    tracked = (_catalog_by_appid(games).join(newest, "game_id", "left").groupBy("appid").agg(
        F.max("ts").alias("last_seen"), F.lit(True).alias("tracked")))
    limit = ts_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    status = (F.when(F.col("tracked").isNull(), "untracked").when(F.col("last_seen").isNull(), "no_prices")
              .when(F.col("last_seen") < limit, "stale"))
    return waiting.join(tracked, "appid", "left").select(
        "appid", status.alias("status"), "players", "last_seen").filter(F.col("status").isNotNull())


def wishlist_waiting_gain(wishlist: DataFrame, games: DataFrame, prices: DataFrame) -> DataFrame:
    """What waiting has brought for each wished game: its price when it was wished for, the
    lowest since then and the price now. Prices of 0 are left out: free or missing.

    A wish is placed among the price rows of its own day. What came before and after that day
    is known from one row for each game and day, so no task sorts a game's whole history."""
    wishes = wishlist.filter(F.col("added_at").isNotNull()).join(_catalog_by_appid(games), "appid")
    points = wishes.select("game_id", F.col("added_at").alias("ts")).distinct()
    events = (prices.filter(F.col("price_usd") > 0).select(
        "game_id", "ts", F.lit(False).alias("wish"),
        F.struct("ts", shop_order("shop_id").alias("shop"), "id", "price_usd").alias("last"),
        F.struct("price_usd", "ts").alias("low"))
        .unionByName(points.withColumn("wish", F.lit(True)), allowMissingColumns=True)
        .withColumn("day", F.to_date("ts")))

    game, so_far = Window.partitionBy("game_id"), (Window.unboundedPreceding, Window.currentRow)
    other_days = (Window.unboundedPreceding, -1)
    days = events.groupBy("game_id", "day").agg(
        F.max("last").alias("last"), F.min("low").alias("low"), F.max("wish").alias("wished")).select(
        "game_id", "day", "wished", F.max("last").over(game).alias("now"),
        F.max("last").over(game.orderBy("day").rowsBetween(*other_days)).alias("before"),
        F.min("low").over(game.orderBy(F.desc("day")).rowsBetween(*other_days)).alias("after"))
    # At the same time, a price counts as known when the wish was made.
    day = Window.partitionBy("game_id", "day")
    placed = events.join(days.filter("wished"), ["game_id", "day"]).select(
        "game_id", F.col("ts").alias("added_at"), "wish", "now",
        F.greatest("before", F.max("last").over(day.orderBy("ts", "wish").rowsBetween(*so_far))).alias("then"),
        F.least("after", F.min("low").over(
            day.orderBy(F.desc("ts"), F.desc("wish")).rowsBetween(*so_far))).alias("since")).filter("wish")
    return wishes.join(placed, ["game_id", "added_at"]).select(
        "steam_id", "appid", "game_id", "added_at", F.col("then.price_usd").alias("price_then"),
        F.col("now.price_usd").alias("price_now"), F.col("since.price_usd").alias("lowest_since"),
        F.col("since.ts").alias("lowest_ts"),
        (F.col("then.price_usd") - F.col("since.price_usd")).cast("double").alias("gain"))
