"""Skew-safe positions equal a plain per-key window, for any partitioning."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealscope.functions.series import day_bucket, numbered_rows, ordered_positions, series_order
from dealscope.operators import prices
from dealscope.sources.schemas import PRICE_HISTORY


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up history: one hot game with most rows, ties in ts, NULL shop ids.
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2023, 1, 1)
    for i in range(4000):
        game = "hot" if rnd.random() < 0.6 else f"g{rnd.randrange(40)}"
        ts = start + dt.timedelta(hours=rnd.randrange(24 * 60))
        shop = rnd.choice([61, None, -1, 61])
        cut = rnd.choice([0, 0, 10, 50, None])
        rows.append((i, game, 1, ts, Decimal(rnd.choice(["4.99", "9.99", "0.00", "19.99"])), Decimal("19.99"),
                     cut, shop, rnd.choice(["Steam", "STEAM Store", None])))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, PRICE_HISTORY).repartition(7)


def _plain(df, order):
    return df.withColumn("want", (F.row_number().over(Window.partitionBy("game_id").orderBy(*order)) - 1).cast("int"))


def test_positions_equal_window(skewed):
    got = ordered_positions(skewed, ["game_id"], series_order(), day_bucket(), "pos", count_col="n")
    both = _plain(got, series_order())
    bad = both.filter((F.col("pos") != F.col("want"))).count()
    assert bad == 0
    counts = both.groupBy("game_id").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("c"))
    assert counts.filter(F.col("n") != F.col("c")).count() == 0


def test_positions_with_keep_range(skewed):
    got = ordered_positions(skewed, ["game_id"], series_order(), day_bucket(), "pos", keep=(40, 59))
    want = _plain(skewed, series_order()).filter(F.col("want").between(40, 59))
    assert sorted((r.game_id, r.id, r.pos) for r in got.collect()) == \
        sorted((r.game_id, r.id, r.want) for r in want.collect())


@pytest.mark.parametrize("sort,descending", [("ts", True), ("ts", False), ("price_usd", False),
                                             ("price_usd", True), ("cut_pct", True)])
def test_history_page_equals_sorted_slice(skewed, sort, descending):
    page = prices.history_page(skewed, sales_only=(sort == "cut_pct"), shop="steam", sort=sort,
                               descending=descending, page=2, size=15)
    rows = skewed.collect()
    expected = []
    by_game = {}
    for r in rows:
        if sort == "cut_pct" and not ((r.cut_pct or 0) > 0):
            continue
        if r.shop_name is None or "steam" not in r.shop_name.lower():
            continue
        by_game.setdefault(r.game_id, []).append(r)
    for game, rs in by_game.items():
        base = sorted(rs, key=lambda r: (r.ts, r.shop_id if r.shop_id is not None else -1, r.id))
        key = {"ts": lambda r: r.ts, "price_usd": lambda r: r.price_usd, "cut_pct": lambda r: r.cut_pct or 0}[sort]
        ordered = sorted(base, key=key, reverse=descending)  # stable: ties keep base order
        pages = -(-len(ordered) // 15)
        for pos in range(30, min(45, len(ordered))):
            expected.append((game, pos, ordered[pos].ts, ordered[pos].price_usd, pages))
    got = [(r.game_id, r.pos, r.ts, r.price_usd, r.pages) for r in page.collect()]
    assert sorted(got) == sorted(expected)


def test_one_game_equals_filtered_all_games(skewed):
    all_games = prices.price_trend(skewed).filter(F.col("game_id") == "g3").collect()
    one = prices.price_trend(skewed.filter(F.col("game_id") == "g3")).collect()
    assert all_games == one


def test_numbered_rows_follow_the_order_of_the_whole_table(skewed):
    got = numbered_rows(skewed, [F.col("game_id").desc(), F.col("id").asc()], "nth").collect()
    want = sorted(sorted(got, key=lambda r: r.id), key=lambda r: r.game_id, reverse=True)
    assert [r.nth for r in want] == list(range(4000))


def test_numbered_rows_of_an_empty_table(skewed):
    assert numbered_rows(skewed.filter("false"), [F.col("id")], "nth").count() == 0
