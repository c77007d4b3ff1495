"""Per-game price-series operators over the price history.

Every operator answers for all games in one plan; a single game's answer is a filter
on the result. Aggregates use Spark's partial (map-side) aggregation, so a game holding
a large share of all rows never lands whole in one task. Positions in a game's series
use :func:`dealscope.functions.series.ordered_positions` for the same reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import (DEFAULT_AS_OF, PRIMARY_SHOP_ID, PRIMARY_SHOP_NAME,
                                      elapsed_days, is_primary_store, ntz_from_micros, ntz_micros,
                                      round_even, round_half_up, shop_order, ts_literal, whole_days)
from dealscope.functions.series import day_bucket, ordered_positions, series_order

PRICE_ROW_COLUMNS = ["id", "game_id", "appid", "ts", "price_usd", "regular_usd", "cut_pct",
                     "shop_id", "shop_name"]

# Named sale seasons and their months, in tie-break order.
SALE_SEASONS = [
    ("Winter", [11, 12]),
    ("Summer", [6, 7]),
    ("Lunar New Year", [2]),
    ("Autumn", [10, 11]),
    ("Spring", [5, 6]),
]

# Months marked as usual sale peaks in the calendar view.
PEAK_MONTHS = [6, 7, 11, 12]


def primary_store_prices(history: DataFrame, shop_id: int = PRIMARY_SHOP_ID,
                         name: str = PRIMARY_SHOP_NAME) -> DataFrame:
    """Rows of the primary store: shop id matches, or the lower-cased name contains ``name``."""
    return history.filter(is_primary_store("shop_id", "shop_name", shop_id, name))


def trailing_prices(prices: DataFrame, days: int = 0,
                    as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows with ``ts >= as_of - days``; 0 days keeps all. Later rows are kept."""
    cols = ["id", "game_id", "ts", "price_usd", "regular_usd", "cut_pct", "shop_id", "shop_name"]
    if not days:
        return prices.select(*cols)
    cutoff = ts_literal(as_of) - F.make_dt_interval(days=F.lit(int(days)))
    return prices.filter(F.col("ts") >= cutoff).select(*cols)


def price_history_range(prices: DataFrame, games: DataFrame, since: str | None = None,
                        until: str | None = None) -> DataFrame:
    """Each catalog game's series within inclusive optional bounds, numbered in time order."""
    rows = prices
    if since is not None:
        rows = rows.filter(F.col("ts") >= ts_literal(since))
    if until is not None:
        rows = rows.filter(F.col("ts") <= ts_literal(until))
    # Numbering comes first: a join on game_id before it would gather a hot game in one task.
    numbered = ordered_positions(rows.drop("appid"), ["game_id"], series_order(), day_bucket(),
                                 "seq0", count_col="n_points")
    catalog = games.select(F.col("id").alias("game_id"), "title", F.col("appid").alias("cat_appid"))
    return numbered.join(catalog, on="game_id", how="inner").select(
        "game_id", (F.col("seq0") + 1).cast("int").alias("seq"), "ts", "price_usd", "regular_usd",
        "cut_pct", "shop_id", "shop_name", "title", F.col("cat_appid").alias("appid"),
        F.col("n_points").cast("bigint").alias("n_points"))


def latest_row_column() -> Column:
    """Aggregate: the newest row as a struct (largest ts, then shop id NULL as -1, then id)."""
    return F.max(F.struct(
        F.col("ts"), shop_order("shop_id").alias("shop_key"), F.col("id"), F.col("price_usd"),
        F.col("regular_usd"), F.col("cut_pct"), F.col("shop_id"), F.col("shop_name")))


def latest_price(prices: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Each game's newest row: largest ts, then shop id (NULL as -1), then id.

    A max over a struct is an aggregate, so it combines map-side and a hot game is
    reduced to one row per input partition before the shuffle. ``extra`` maps names to
    further aggregates computed in the same pass.
    """
    extra = extra or {}
    latest = prices.groupBy("game_id").agg(latest_row_column().alias("r"),
                                           *[c.alias(n) for n, c in extra.items()])
    return latest.select("game_id", "r.id", "r.ts", "r.price_usd", "r.regular_usd", "r.cut_pct",
                         "r.shop_id", "r.shop_name", *extra)


def _sale_mean(cond: Column) -> Column:
    """Mean cut over rows with cut > 0 and ``cond``; 0 when there is none."""
    sale = (F.col("cut_pct") > 0) & cond
    total = F.sum(F.when(sale, F.col("cut_pct")))
    count = F.count(F.when(sale, F.lit(1)))
    return F.when(count > 0, total.cast("double") / count).otherwise(F.lit(0.0))


def mean_and_low() -> dict[str, Column]:
    """Aggregates of price_stats' min_price and (rounded) avg_price, to add to another pass."""
    return {"min_price": F.min("price_usd").cast("double"),
            "avg_price": round_even(F.sum("price_usd").cast("double") / F.count(F.lit(1)), 4)}


def price_aggregate_columns() -> list[Column]:
    """Aggregate expressions of the unrounded per-game statistics."""
    month = F.month("ts")
    return [
        F.min("price_usd").alias("min_price_dec"),
        F.max("price_usd").alias("max_price_dec"),
        (F.sum("price_usd").cast("double") / F.count(F.lit(1))).alias("avg_price_raw"),
        F.coalesce(F.max("cut_pct"), F.lit(0)).alias("max_discount"),
        _sale_mean(F.lit(True)).alias("avg_sale_raw"),
        _sale_mean(month.isin(10, 11, 12)).alias("avg_q4_raw"),
        _sale_mean(month.isin(6, 7, 8)).alias("avg_summer_raw"),
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("cut_pct") > 0, F.lit(1))).alias("sale_rows"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    ]


def price_aggregates(prices: DataFrame) -> DataFrame:
    """Unrounded per-game statistics in one hash aggregate (shared by several operators)."""
    return prices.groupBy("game_id").agg(*price_aggregate_columns())


def rounded_stats(agg: DataFrame, with_sale_rows: bool = False) -> list[Column]:
    """price_stats' columns from the unrounded aggregate columns."""
    return [
        "game_id",
        F.col("min_price_dec").cast("double").alias("min_price"),
        F.col("max_price_dec").cast("double").alias("max_price"),
        round_even(F.col("avg_price_raw"), 4).alias("avg_price"),
        F.col("max_discount").cast("int").alias("max_discount"),
        round_even(F.col("avg_sale_raw"), 4).alias("avg_discount_when_on_sale"),
        F.col("total_records").cast("bigint").alias("total_records"),
        "first_seen", "last_seen",
        round_even(F.col("avg_q4_raw"), 4).alias("avg_cut_q4"),
        round_even(F.col("avg_summer_raw"), 4).alias("avg_cut_summer"),
        *([F.col("sale_rows").cast("bigint")] if with_sale_rows else []),
    ]


def price_stats(prices: DataFrame, with_sale_rows: bool = False) -> DataFrame:
    """Per game: lows, highs, averages, discounts, counts, first and last sightings and
    seasonal sale depth; doubles rounded to 4 decimals, half to even. With
    ``with_sale_rows`` the count of rows with a cut above 0 is added."""
    agg = price_aggregates(prices)
    return agg.select(*rounded_stats(agg, with_sale_rows))


def days_since_low(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole days since the latest row at the game's all-time low, at least 0.

    One pass: the minimum of (price, -time) is the low with its latest time.
    """
    micros = ntz_micros(F.col("ts"))
    low = prices.groupBy("game_id").agg(
        F.min(F.struct(F.col("price_usd"), F.negative(micros).alias("neg_us"))).alias("low"))
    low_ts = ntz_from_micros(F.negative(F.col("low.neg_us")))
    return low.select(
        "game_id", F.col("low.price_usd").alias("all_time_low"), low_ts.alias("low_ts"),
        F.greatest(whole_days(ts_literal(as_of), low_ts), F.lit(0)).cast("int").alias("days_since_low"))


def seasonal_patterns(prices: DataFrame) -> DataFrame:
    """Per game and calendar month, over sale rows: mean cut, row count, lowest price."""
    return (prices.filter(F.col("cut_pct") > 0)
            .groupBy("game_id", F.month("ts").cast("int").alias("month"))
            .agg(F.avg(F.col("cut_pct").cast("double")).alias("avg_discount"),
                 F.count(F.lit(1)).alias("sample_size"),
                 F.min("price_usd").alias("min_price")))


def seasonal_calendar(seasonal: DataFrame) -> DataFrame:
    """Twelve months per game with sales: zeros for absent months, intensity relative to
    the game's deepest month, and peak months marked."""
    months = (seasonal.select("game_id").distinct()
              .select("game_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    filled = months.join(seasonal.select("game_id", "month", "avg_discount", "sample_size"),
                         on=["game_id", "month"], how="left")
    avg = F.coalesce(F.col("avg_discount"), F.lit(0.0))
    peak = F.max(avg).over(Window.partitionBy("game_id"))
    return filled.select(
        "game_id", F.col("month").cast("int").alias("month"), avg.alias("avg_discount"),
        F.coalesce(F.col("sample_size"), F.lit(0)).cast("bigint").alias("sample_size"),
        (avg / peak).alias("intensity"),
        F.col("month").isin(*PEAK_MONTHS).alias("is_peak"))


def price_histogram(prices: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each game's prices >= 0, empty bins included.

    The bin is ``min(floor((p - min) / w), bins - 1)``, so the maximum falls in the last
    bin. Games whose prices are all equal get no rows.
    """
    # The history is reduced to one row per game and distinct price before anything else.
    seen = (prices.filter(F.col("price_usd") >= 0)
            .groupBy("game_id", F.col("price_usd").cast("double").alias("p"))
            .agg(F.count(F.lit(1)).alias("c")))
    game = Window.partitionBy("game_id")
    ranged = (seen.select("game_id", "p", "c", F.min("p").over(game).alias("lo"),
                          F.max("p").over(game).alias("hi"), F.sum("c").over(game).alias("n"))
              .filter(F.col("lo") != F.col("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    own = F.least(F.floor((F.col("p") - F.col("lo")) / F.col("w")), F.lit(bins - 1))
    out = (ranged.groupBy("game_id", "lo", "w", "n")
           .agg(F.array(*[F.sum(F.when(own == i, F.col("c"))) for i in range(bins)]).alias("counts"))
           .select("game_id", "lo", "w", "n", F.posexplode("counts").alias("bin", "bin_count")))
    start = F.col("lo") + F.col("bin") * F.col("w")
    end = F.col("lo") + (F.col("bin") + 1) * F.col("w")
    count = F.coalesce(F.col("bin_count"), F.lit(0)).cast("bigint")
    return out.select(
        "game_id", F.col("bin").cast("int").alias("bin"), start.alias("bin_start"),
        end.alias("bin_end"), ((start + end) / 2).alias("midpoint"), count.alias("bin_count"),
        round_half_up(count / F.col("n") * 100).cast("int").alias("pct"),
        (end <= F.col("lo") * 1.2).alias("is_low"))


def next_sale_estimate(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days until the next sale from the mean gap between sale rows (at least two).

    The mean of consecutive gaps telescopes to (last - first) / (n - 1), so no sort is needed.
    """
    sales = (prices.filter(F.col("cut_pct") > 0).groupBy("game_id")
             .agg(F.count(F.lit(1)).alias("sale_rows"), F.min("ts").alias("first_sale"),
                  F.max("ts").alias("last_sale"))
             .filter(F.col("sale_rows") >= 2))
    gap = elapsed_days(F.col("last_sale"), F.col("first_sale")) / (F.col("sale_rows") - 1)
    since = elapsed_days(ts_literal(as_of), F.col("last_sale"))
    until = F.greatest(round_half_up(gap - since), F.lit(0)).cast("bigint")
    return sales.select(
        "game_id", F.col("sale_rows").cast("bigint").alias("sale_rows"),
        round_half_up(gap).cast("bigint").alias("avg_gap_days"),
        round_half_up(since).cast("bigint").alias("days_since_last"),
        until.alias("days_until"),
        F.when(until <= 7, "high").when(until <= 30, "medium").otherwise("low").alias("urgency"))


def best_sale_seasons(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                      k: int = 3, seasons: list[tuple[str, list[int]]] | None = None) -> DataFrame:
    """Rank named sale seasons per game by the mean of their months' average sale cut
    (a missing month counts 0), with months until each; the first k per game."""
    seasons = seasons or SALE_SEASONS
    eligible = (prices.filter(F.col("cut_pct") > 0).groupBy("game_id")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("game_id"))
    by_month = (seasonal_patterns(prices).groupBy("game_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("month", "avg_discount"))).alias("m")))
    table = F.array(*[F.struct(F.lit(i).alias("order"), F.lit(name).alias("season"),
                               F.array(*[F.lit(m) for m in months]).alias("months"))
                      for i, (name, months) in enumerate(seasons)])
    current = F.month(ts_literal(as_of))
    per = (eligible.join(by_month, on="game_id", how="inner")
           .select("game_id", "m", F.explode(table).alias("s")))
    total = F.aggregate(F.col("s.months"), F.lit(0.0),
                        lambda acc, mo: acc + F.coalesce(F.try_element_at(F.col("m"), mo), F.lit(0.0)))
    value = round_half_up(total / F.size(F.col("s.months"))).cast("int")
    until = F.array_min(F.transform(F.col("s.months"), lambda mo: F.pmod(mo - current, F.lit(12))))
    scored = per.select("game_id", F.col("s.order").alias("order"), F.col("s.season").alias("season"),
                        value.alias("avg_discount"), until.cast("int").alias("months_until"))
    ranked = scored.filter(F.col("avg_discount") > 0).withColumn(
        "rank", F.row_number().over(Window.partitionBy("game_id").orderBy(
            F.col("avg_discount").desc(), F.col("order").asc())))
    return ranked.filter(F.col("rank") <= k).select(
        "game_id", F.col("rank").cast("int").alias("rank"), "season", "avg_discount", "months_until")


def downsample_series(prices: DataFrame, max_points: int = 300, days: int = 0,
                      as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keep each game's rows whose 0-based index is a multiple of ceil(n / max_points),
    or all rows when n <= max_points."""
    rows = trailing_prices(prices, days, as_of)
    numbered = ordered_positions(rows, ["game_id"], series_order(), day_bucket(), "idx",
                                 count_col="n")
    step = F.when(F.col("n") <= max_points, F.lit(1)).otherwise(
        F.ceil(F.col("n") / F.lit(max_points)))
    return numbered.filter(F.pmod(F.col("idx"), step) == 0).select(
        "game_id", "idx", "ts", "price_usd", "cut_pct", "shop_id")


def sale_summary(points: DataFrame) -> DataFrame:
    """Per game: points, sale points, their rounded mean cut and best cut (0 without sales)."""
    sale = F.col("cut_pct") > 0
    mean = F.avg(F.when(sale, F.col("cut_pct").cast("double")))
    return points.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.count(F.when(sale, F.lit(1))).cast("bigint").alias("sale_points"),
        F.coalesce(round_half_up(mean), F.lit(0)).cast("int").alias("avg_cut"),
        F.coalesce(F.max(F.when(sale, F.col("cut_pct"))), F.lit(0)).cast("int").alias("best_cut"))


def fitted_trend(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Least-squares slope of price on row index (prices > 0, series order), 6 decimals, for
    each game with such a price.

    With index i = 0..n-1, sum(i) and sum(i^2) are closed forms, so only sum(p) and
    sum(i * p) are needed. sum(i * p) is assembled per (game, day): each day contributes
    its rows' local index times price plus the day's offset times its price sum, so no
    task ever sorts a whole game.
    """
    rows = prices.filter(F.col("price_usd") > 0).select(
        "game_id", "ts", "shop_id", "id",
        (F.col("price_usd") * 100).cast("decimal(12,0)").alias("cents"),
        F.to_date("ts").alias("day"))
    local = Window.partitionBy("game_id", "day").orderBy(*series_order())
    days = (rows.withColumn("li", (F.row_number().over(local) - 1).cast("decimal(20,0)"))
            .groupBy("game_id", "day")
            .agg(F.count(F.lit(1)).alias("c"), F.sum("cents").alias("sp"),
                 F.sum(F.col("li") * F.col("cents")).alias("slp")))
    before = Window.partitionBy("game_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("off", F.coalesce(F.sum("c").over(before), F.lit(0)))
    sums = days.groupBy("game_id").agg(
        F.sum("c").alias("n"), F.sum("sp").alias("sp"),
        F.sum(F.col("slp") + F.col("off").cast("decimal(20,0)") * F.col("sp")).alias("sip"))
    n = F.col("n").cast("double")
    sum_i = n * (n - 1) / 2
    num = n * F.col("sip").cast("double") - sum_i * F.col("sp").cast("double")
    den = n * n * (n * n - 1) / 12
    slope = F.when(F.col("n") >= min_rows, round_even(num / den / 100, 6)).otherwise(F.lit(0.0))
    return sums.select("game_id", F.col("n").cast("bigint").alias("n"), slope.alias("slope"))


def price_trend(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """The fitted trend of every game; 0 for those without a price above 0."""
    games = prices.select("game_id").distinct()
    return (games.join(fitted_trend(prices, min_rows), on="game_id", how="left")
            .select("game_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope")))


HISTORY_SORTS = {"ts", "price_usd", "cut_pct"}


def history_page(prices: DataFrame, sales_only: bool = False, shop: str = "", sort: str = "ts",
                 descending: bool = True, page: int = 0, size: int = 20) -> DataFrame:
    """One page of each game's price table, filtered and sorted; equal keys keep series
    order. Only the buckets overlapping the page are ever sorted."""
    if sort not in HISTORY_SORTS:
        raise ValueError(f"sort must be one of {sorted(HISTORY_SORTS)}")
    rows = prices
    if sales_only:
        rows = rows.filter(F.col("cut_pct") > 0)
    if shop:
        rows = rows.filter(F.coalesce(F.lower(F.col("shop_name")).contains(shop.lower()), F.lit(False)))
    base = series_order()
    day = F.to_date(F.col("ts"))
    if sort == "ts":
        key = F.col("ts")
        order = [key.desc() if descending else key.asc()] + base[1:]
        buckets = [(day, not descending)]
    else:
        key = F.col("price_usd") if sort == "price_usd" else F.coalesce(F.col("cut_pct"), F.lit(0))
        order = [key.desc() if descending else key.asc()] + base
        buckets = [(key, not descending), (day, True)]
    lo, hi = page * size, page * size + size - 1
    paged = ordered_positions(rows, ["game_id"], order, buckets, "pos", count_col="n", keep=(lo, hi))
    return paged.select(
        "game_id", "pos",
        "ts", "price_usd", "regular_usd", "cut_pct", "shop_name",
        F.ceil(F.col("n") / F.lit(size)).cast("bigint").alias("pages"))


def classify_deals(prices: DataFrame, low_ratio: float = 1.02, big_cut: int = 75,
                   near_ratio: float = 1.10, below_avg_ratio: float = 0.7) -> DataFrame:
    """Current price against the all-time low and average: deal class, gaps and a
    below-average flag. A NULL cut counts as 0."""
    per_game = latest_price(prices, mean_and_low()).select(
        "game_id", F.col("price_usd").cast("double").alias("current_price"),
        F.coalesce(F.col("cut_pct"), F.lit(0)).cast("int").alias("discount_pct"),
        F.col("min_price").alias("all_time_low"), "avg_price")
    cur, low, avg = F.col("current_price"), F.col("all_time_low"), F.col("avg_price")
    return per_game.select(
        "game_id", "current_price", "discount_pct", "all_time_low", "avg_price",
        F.when(cur <= low * low_ratio, "all_time_low")
         .when(F.col("discount_pct") >= big_cut, "big_deal")
         .when(cur <= low * near_ratio, "near_low").alias("deal_class"),
        (cur < avg * below_avg_ratio).alias("below_avg"),
        (avg - cur).alias("vs_avg"), (cur - low).alias("vs_low"))


def game_insights(prices: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The forecast panel per game: next sale, best season, deal class, low-band share."""
    games = prices.select("game_id").distinct()
    nxt = next_sale_estimate(prices, as_of).select("game_id", "days_until", "urgency")
    season = (best_sale_seasons(prices, as_of, k=1)
              .select("game_id", F.col("season").alias("best_season"),
                      F.col("avg_discount").alias("best_season_discount")))
    deals = classify_deals(prices).select("game_id", "deal_class")
    low_band = (price_histogram(prices).groupBy("game_id")
                .agg(F.sum(F.when(F.col("is_low"), F.col("pct")).otherwise(F.lit(0)))
                     .cast("bigint").alias("low_band_share")))
    out = (games.join(nxt, "game_id", "left").join(season, "game_id", "left")
           .join(deals, "game_id", "left").join(low_band, "game_id", "left"))
    return out.select("game_id", "days_until", "urgency", "best_season",
                      F.col("best_season_discount").cast("int"), "deal_class", "low_band_share")


def price_drop_events(prices: DataFrame) -> DataFrame:
    """Observations whose price fell from the previous observation of the same game (series
    order), with the size of the drop: the starts of price cuts rather than sale rows.

    Rows are compared within their day; a day's first row is compared with the last row of
    the game's previous day, so that a hot game is spread over its days.
    """
    day = Window.partitionBy("game_id", "day")
    in_day = day.orderBy(*series_order())
    seen = F.struct("ts", "price_usd")
    rows = (prices.select("game_id", "id", "ts", "shop_id", "price_usd", F.to_date("ts").alias("day"))
            .select("game_id", "day", "ts", "price_usd", F.row_number().over(in_day).alias("nth"),
                    F.count(F.lit(1)).over(day).alias("day_rows"), F.lag(seen).over(in_day).alias("prev")))
    series = Window.partitionBy("game_id").orderBy("day")
    earlier = F.sum("day_rows").over(series.rowsBetween(Window.unboundedPreceding, -1))
    days = rows.filter(F.col("nth") == F.col("day_rows")).select(
        "game_id", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"),
        F.lag(seen).over(series).alias("prev_day"))
    prev = F.coalesce("prev", "prev_day")
    pairs = rows.join(days, ["game_id", "day"]).select(
        "game_id", (F.col("earlier") + F.col("nth") - 1).cast("int").alias("idx"), "ts", "price_usd",
        prev["ts"].alias("prev_ts"), prev["price_usd"].alias("prev_price"),
    ).filter(F.col("price_usd") < F.col("prev_price"))
    drop = F.col("prev_price") - F.col("price_usd")
    return pairs.select(
        "game_id", "idx", "ts", "prev_ts", "prev_price", "price_usd", drop.alias("drop_usd"),
        round_even(drop.cast("double") / F.col("prev_price").cast("double") * 100, 2).alias("drop_pct"))


def shop_price_spread(history: DataFrame) -> DataFrame:
    """Per game and calendar day over all shops: the cheapest and dearest observed price,
    their spread, and how many distinct shops were seen (NULL shop ids read as -1) -- how
    much buying at the right store would have saved that day."""
    return (history.groupBy("game_id", F.to_date("ts").alias("day"))
            .agg(F.min("price_usd").alias("min_price"), F.max("price_usd").alias("max_price"),
                 F.count_distinct(shop_order("shop_id")).alias("shops"),
                 F.count(F.lit(1)).alias("observations"))
            .withColumn("spread", F.col("max_price") - F.col("min_price")))
