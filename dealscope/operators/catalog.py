"""Catalog-level listings, rankings and data-quality counts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF, ts_literal, whole_days
from dealscope.operators.prices import (days_since_low, latest_price, price_stats,
                                        seasonal_patterns)


def listable_games(games: DataFrame) -> DataFrame:
    """Games with an appid and a real title: non-NULL, non-empty, not equal to the id."""
    return games.filter(F.col("appid").isNotNull() & F.col("title").isNotNull()
                        & (F.length("title") > 0) & (F.col("title") != F.col("id")))


def lookup_by_key(table: DataFrame, keys: DataFrame | Iterable, on: str) -> DataFrame:
    """Rows whose ``on`` column equals one of ``keys`` (a list or a one-column DataFrame).

    NULL keys match nothing and repeated keys do not repeat rows.
    """
    if isinstance(keys, DataFrame):
        key_col = keys.columns[0]
        wanted = keys.select(F.col(key_col).alias("__key")).filter(F.col("__key").isNotNull())
        return table.join(wanted, table[on] == wanted["__key"], "left_semi")
    values = [k for k in keys if k is not None]
    return table.filter(F.col(on).isin(values))


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Global top ``limit`` rows by ``order`` with rank from 1 (ordered take, then a window
    over at most ``limit`` rows)."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_deals(games: DataFrame, prices: DataFrame, limit: int | None = 24) -> DataFrame:
    """Listable games whose latest row is discounted, deepest cut first, then cheapest,
    then id; with the game's all-time low. ``limit=None`` returns all candidates."""
    latest = latest_price(prices, {"min_price": F.min("price_usd")}).filter(F.col("cut_pct") > 0).drop("id")
    cands = (listable_games(games).select("id", "title", "appid")
             .join(latest.withColumnRenamed("game_id", "id"), on="id", how="inner")
             .select("id", "title", "appid", F.col("price_usd").alias("current_price"),
                     F.col("regular_usd").alias("regular_price"),
                     F.col("cut_pct").alias("discount_pct"), F.col("ts").alias("last_seen"),
                     "min_price"))
    if limit is None:
        return cands
    order = [F.col("discount_pct").desc(), F.col("current_price").asc(), F.col("id").asc()]
    return _ranked(cands, order, limit).select(
        "rank", "id", "title", "appid", "current_price", "regular_price", "discount_pct",
        "last_seen", "min_price")


def top_signals(preds: DataFrame, games: DataFrame, prices: DataFrame, signal: str = "BUY",
                limit: int = 24) -> DataFrame:
    """Best-scored listable games with the given stored signal, with the latest price."""
    latest = latest_price(prices).select(F.col("game_id").alias("id"), "price_usd", "cut_pct")
    rows = (preds.filter(F.col("signal") == signal)
            .join(listable_games(games).select("id", "title", "appid"),
                  preds["game_id"] == F.col("id"), "inner")
            .join(latest, on="id", how="left")
            .select("id", "title", "appid", "score", "signal", "reason",
                    F.coalesce(F.col("price_usd"), F.lit(0).cast("decimal(10,2)")).alias("current_price"),
                    F.coalesce(F.col("cut_pct"), F.lit(0)).cast("int").alias("discount_pct")))
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    return _ranked(rows, order, limit).select(
        "rank", "id", "title", "appid", "score", "signal", "reason", "current_price", "discount_pct")


def catalog_listing(games: DataFrame, prices: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of listable games by primary history size (then id), with their lowest
    price and deepest discount; rank counts over all listable games."""
    per_game = prices.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_usd").alias("lo"), F.max("cut_pct").alias("cut"))
    rows = (listable_games(games)
            .join(per_game.withColumnRenamed("game_id", "id"), on="id", how="left")
            .select("id", "title", "appid", "slug",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_records"),
                    F.coalesce(F.col("lo"), F.lit(0).cast("decimal(10,2)")).alias("min_price"),
                    F.coalesce(F.col("cut"), F.lit(0)).cast("int").alias("max_discount")))
    order = [F.col("total_records").desc(), F.col("id").asc()]
    return (_ranked(rows, order, offset + limit).filter(F.col("rank") > offset)
            .select(F.col("rank").cast("bigint").alias("rank"), "id", "title", "appid", "slug",
                    "total_records", "min_price", "max_discount"))


def age_label(days: F.Column) -> F.Column:
    """today, yesterday, <d>d ago, <m>mo ago (30-day months) or <y>y ago (12 months)."""
    months = F.floor(days / 30)
    return (F.when(days == 0, F.lit("today")).when(days == 1, F.lit("yesterday"))
            .when(days < 30, F.concat(days.cast("string"), F.lit("d ago")))
            .when(months < 12, F.concat(months.cast("string"), F.lit("mo ago")))
            .otherwise(F.concat(F.floor(months / 12).cast("string"), F.lit("y ago"))))


def deal_bands(games: DataFrame, prices: DataFrame, preds: DataFrame,
               as_of: str | _dt.datetime = DEFAULT_AS_OF, near_ratio: float = 1.05) -> DataFrame:
    """Segments of the current deal list: discount tier, score band, near-low flag, age."""
    deals = top_deals(games, prices, limit=None)
    scored = deals.join(preds.select(F.col("game_id").alias("id"), "score"), on="id", how="left")
    cut = F.col("discount_pct")
    score = F.col("score").cast("double")
    days = whole_days(ts_literal(as_of), F.col("last_seen"))
    return scored.select(
        "id", "discount_pct", F.col("current_price").cast("double").alias("current_price"),
        F.col("min_price").cast("double").alias("min_price"), score.alias("score"),
        F.when(cut >= 75, 75).when(cut >= 50, 50).when(cut >= 25, 25).otherwise(0)
         .cast("int").alias("discount_tier"),
        F.when(score >= 70, "high").when(score >= 50, "mid").when(score.isNotNull(), "low")
         .alias("score_band"),
        (F.col("current_price") <= F.col("min_price") * near_ratio).alias("near_low"),
        age_label(days).alias("age_label"))


def _orphans(games: DataFrame) -> DataFrame:
    return games.filter((F.col("title") == F.col("id")) | F.col("appid").isNull())


def orphan_games(games: DataFrame, history: DataFrame, limit: int | None = None) -> DataFrame:
    """Games with a placeholder title or no appid, with the smallest appid seen in their
    price history (any shop). History is narrowed to those games before aggregating."""
    orphans = _orphans(games).select(F.col("id").alias("game_id"), "title", "appid")
    recovered = (history.filter(F.col("appid").isNotNull())
                 .join(orphans.select("game_id"), on="game_id", how="left_semi")
                 .groupBy("game_id").agg(F.min("appid").alias("recovered_appid")))
    out = orphans.join(recovered, on="game_id", how="left").select(
        "game_id", "title", "appid", F.col("recovered_appid").cast("int"))
    if limit is not None:
        out = out.orderBy("game_id").limit(limit)
    return out


def store_distribution(history: DataFrame, limit: int = 20) -> DataFrame:
    """Stored rows per (shop_name, shop_id), exactly as stored, largest first."""
    counts = history.groupBy("shop_name", "shop_id").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("shop_name").asc_nulls_first(),
             F.col("shop_id").asc_nulls_first()]
    return _ranked(counts, order, limit).select("rank", "shop_name", "shop_id", "row_count")


def _one_row(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row partial counts (each filling some columns) into one row."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def catalog_health(games: DataFrame, history: DataFrame) -> DataFrame:
    """Counts: all games, without appid, placeholder title, and without appid but with
    an appid somewhere in their price history."""
    counts = games.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count(F.when(F.col("appid").isNull(), F.lit(1))).alias("no_appid"),
        F.count(F.when(F.col("title") == F.col("id"), F.lit(1))).alias("placeholder_title"))
    no_appid = games.filter(F.col("appid").isNull()).select(F.col("id").alias("game_id"))
    with_hist = history.filter(F.col("appid").isNotNull()).select("game_id").distinct()
    recoverable = no_appid.join(with_hist, on="game_id", how="left_semi").agg(
        F.count(F.lit(1)).alias("recoverable"))
    return _one_row([counts, recoverable],
                    ["total_games", "no_appid", "placeholder_title", "recoverable"])


def overview_stats(games: DataFrame, history: DataFrame, preds: DataFrame) -> DataFrame:
    """Headline counts: games, price rows over all shops, games marked BUY and WAIT."""
    g = games.agg(F.count(F.lit(1)).alias("total_games"))
    h = history.agg(F.count(F.lit(1)).alias("total_price_records"))
    p = preds.agg(
        F.count_distinct(F.when(F.col("signal") == "BUY", F.col("game_id"))).alias("buy_games"),
        F.count_distinct(F.when(F.col("signal") == "WAIT", F.col("game_id"))).alias("wait_games"))
    return _one_row([g, h, p], ["total_games", "total_price_records", "buy_games", "wait_games"])


def audit_catalog(games: DataFrame, history: DataFrame, shops: int = 20) -> DataFrame:
    """One report of several sections, a row per entry: ``section, name, value, detail``.

    ``health`` has the catalog's counts, ``shop`` the largest shops by price rows, and
    ``orphan`` every game that needs repair, its value being the appid recovered from the
    history, if any.
    """
    health = catalog_health(games, history)
    counts = health.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value"))
        for c in health.columns])).alias("c")).select(
        F.lit("health").alias("section"), "c.name", "c.value", F.lit(None).cast("string").alias("detail"))
    shop = store_distribution(history, shops).select(
        F.lit("shop"), "shop_name", F.col("row_count").cast("bigint"), F.col("shop_id").cast("string"))
    orphan = orphan_games(games, history).select(
        F.lit("orphan"), "game_id", F.col("recovered_appid").cast("bigint"), "title")
    return counts.union(shop).union(orphan)


def game_detail(games: DataFrame, prices: DataFrame,
                as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One nested record per catalog game for its detail page: identity, price statistics
    and days since the low (NULL without prices), and the seasonal sale pattern as an
    array ordered by month (empty without sales). The per-game parts are aggregated
    before they are joined to the catalog."""
    stats = price_stats(prices)
    low = days_since_low(prices, as_of).select("game_id", "days_since_low")
    seasonal = (seasonal_patterns(prices).groupBy("game_id")
                .agg(F.array_sort(F.collect_list(F.struct("month", "avg_discount", "sample_size",
                                                          "min_price"))).alias("seasonal")))
    stat_cols = [c for c in stats.columns if c != "game_id"]
    per_game = (stats.select("game_id", F.struct(*stat_cols).alias("stats"))
                .join(low, "game_id", "left").join(seasonal, "game_id", "left"))
    empty = F.array().cast("array<struct<month:int,avg_discount:double,sample_size:bigint,"
                           "min_price:decimal(10,2)>>")
    return (games.select(F.col("id").alias("game_id"), "title", "slug", "appid")
            .join(per_game, "game_id", "left")
            .select("game_id", "title", "slug", "appid", "stats", "days_since_low",
                    F.coalesce(F.col("seasonal"), empty).alias("seasonal")))


def ingest_summary(statuses: DataFrame) -> DataFrame:
    """Roll up a sync run's per-appid statuses ``(rank, appid, status, rows_inserted)``:
    games synced, rows inserted, errors (not found or no history) and the synced appids
    in list order. The run's list is bounded by its target length."""
    ok = F.col("status") == "ok"
    return statuses.agg(
        F.count(F.when(ok, F.lit(1))).cast("bigint").alias("games_synced"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.count(F.when(~ok, F.lit(1))).cast("bigint").alias("errors"),
        F.transform(F.array_sort(F.collect_list(F.when(ok, F.struct("rank", "appid")))),
                    lambda s: s["appid"]).alias("synced_appids"))


def plain_title(title: str) -> F.Column:
    """A title without trademark signs, in lower case and without spaces at its ends; else NULL."""
    plain = F.trim(F.lower(F.replace(F.col(title), F.lit("™"), F.lit(""))))
    return F.when(plain != "", plain)


def link_games_by_title(games: DataFrame, apps: DataFrame) -> DataFrame:
    """For each catalog game without an appid, the app of the same title: game_id, status, appid.

    ``apps`` has the columns appid and title. unmatched: no app has the title; ambiguous:
    several appids or another such game have it; taken: a catalog game has the appid already;
    else linked, with the appid.
    """
    titled = apps.select("appid", plain_title("title").alias("plain")).dropna().groupBy("plain").agg(
        F.min("appid").alias("appid"), (F.min("appid") != F.max("appid")).alias("several"))
    waiting = games.filter(F.col("appid").isNull()).select(F.col("id").alias("game_id"), plain_title("title").alias("plain"))
    shared = waiting.filter(F.col("plain").isNotNull()).groupBy("plain").agg(
        (F.count(F.lit(1)) > 1).alias("shared"))
    taken = games.filter(F.col("appid").isNotNull()).select("appid").distinct().withColumn("taken", F.lit(True))
    found = (waiting.join(titled.join(shared, "plain"), "plain", "left").join(taken, "appid", "left"))
    status = (F.when(F.col("appid").isNull(), "unmatched").when(F.col("several") | F.col("shared"), "ambiguous")
              .when(F.col("taken"), "taken").otherwise("linked"))
    return found.select("game_id", status.alias("status"), F.when(status == "linked", F.col("appid")).alias("appid"))
