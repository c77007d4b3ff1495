"""Hand-derived cases on small made-up series, both sides of the thresholds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.operators import catalog, merges, players, prices, recommend, scoring
from dealscope.sources.schemas import GAME_CATALOG, GENRE_KEYWORDS, PRICE_HISTORY

AS_OF = "2024-07-10 00:00:00"


def _prices(spark, rows):
    """rows: (game_id, ts, price, cut, shop_id, shop_name) with regular price 20."""
    data = [(i + 1, g, 1, dt.datetime.fromisoformat(t), Decimal(str(p)), Decimal("20.00"), c, s, n)
            for i, (g, t, p, c, s, n) in enumerate(rows)]
    return spark.createDataFrame(data, PRICE_HISTORY)


@pytest.fixture(scope="module")
def g1(spark):
    # Made-up series of one game; the last row is another shop's and is filtered out.
    rows = [("g1", "2023-11-22", 10, 50, 61, "Steam"), ("g1", "2023-11-29", 20, 0, 61, "Steam"),
            ("g1", "2023-12-21", 15, 25, 61, "Steam"), ("g1", "2024-01-04", 20, 0, 61, "Steam"),
            ("g1", "2024-06-27", 5, 75, 61, "Steam"), ("g1", "2024-07-01", 1, 95, 35, "GOG")]
    return prices.primary_store_prices(_prices(spark, rows))


def test_g1_stats_and_low(g1):
    s = prices.price_stats(g1).collect()[0]
    assert (s.min_price, s.max_price, s.avg_price, s.max_discount, s.total_records) == (5.0, 20.0, 14.0, 75, 5)
    assert (s.avg_discount_when_on_sale, s.avg_cut_q4, s.avg_cut_summer) == (50.0, 37.5, 75.0)
    assert prices.days_since_low(g1, AS_OF).collect()[0].days_since_low == 13


def test_g1_features_and_rule_score(g1):
    f = scoring.price_features(g1, AS_OF).collect()[0]
    assert [f[c] for c in scoring.FEATURES] == [75, 13, 0.3571, 75.0, 37.5, 75.0, 7, 13, 0.6, -1.0]
    r = scoring.rule_scores(scoring.price_features(g1, AS_OF)).collect()[0]
    assert (r.score, r.signal, r.reason_code, r.confidence) == (100.0, "BUY", "deep_discount", 0.6)


def test_g1_next_sale_seasons_histogram_and_class(g1):
    n = prices.next_sale_estimate(g1, AS_OF).collect()[0]
    assert (n.avg_gap_days, n.days_since_last, n.days_until, n.urgency) == (109, 13, 96, "low")
    seasons = [(r.season, r.avg_discount, r.months_until)
               for r in prices.best_sale_seasons(g1, AS_OF, k=5).orderBy("rank").collect()]
    assert seasons[:3] == [("Winter", 38, 4), ("Summer", 38, 0), ("Spring", 38, 10)]
    assert seasons[3] == ("Autumn", 25, 3)
    counts = [r.bin_count for r in prices.price_histogram(g1).orderBy("bin").collect()]
    assert counts == [1, 0, 0, 1, 0, 0, 1, 0, 0, 2]
    assert prices.classify_deals(g1).collect()[0].deal_class == "all_time_low"


def test_fresh_low_reads_as_a_year(spark):
    # Made-up flat series whose low was set half a day before as_of.
    rows = [("g2", t, 10, 0, 61, "Steam") for t in ("2024-01-01", "2024-03-01", "2024-07-09T12:00:00")]
    g2 = _prices(spark, rows)
    r = scoring.rule_scores(scoring.price_features(g2, AS_OF)).collect()[0]
    assert (r.score, r.signal, r.reason_code) == (56.0, "BUY", "favourable")
    later = scoring.rule_scores(scoring.price_features(g2, "2024-07-11 00:00:00")).collect()[0]
    assert (later.score, later.signal, later.reason_code) == (76.0, "BUY", "multiple_indicators")


def test_wait_bands(spark):
    base = [("g3", "2023-01-01", 10, 0, 61, "Steam"), ("g3", "2023-02-01", 10, 0, 61, "Steam"),
            ("g3", "2023-03-01", 20, 0, 61, "Steam")]
    r = scoring.rule_scores(scoring.price_features(_prices(spark, base), "2024-03-10 00:00:00")).collect()[0]
    assert (r.score, r.signal, r.reason_code) == (42.0, "WAIT", "near_average")
    more = base + [("g3", "2023-04-01", 20, 0, 61, "Steam"), ("g3", "2023-05-01", 20, 0, 61, "Steam")]
    f = scoring.price_features(_prices(spark, more), "2024-03-10 00:00:00")
    row = f.collect()[0]
    assert (row.price_vs_avg_ratio, row.price_trend_slope) == (1.25, 3.0)
    r = scoring.rule_scores(f).collect()[0]
    assert (r.score, r.signal, r.reason_code) == (37.0, "WAIT", "not_on_sale")


def test_recommendation_example(spark):
    # Made-up taxonomy, library and one candidate.
    tax = spark.createDataFrame([("library", 1, "RPG", "dragon"), ("library", 1, "RPG", "souls"),
                                 ("library", 2, "FPS", "doom"), ("library", 5, "Survival", "ark")],
                                GENRE_KEYWORDS)
    lib = spark.createDataFrame([("u1", 1, "Red Dragon", 600, None, None), ("u1", 2, "Doom", 300, None, None)],
                                "steam_id string, appid int, game_title string, playtime_mins int, "
                                "last_played timestamp_ntz, synced_at timestamp_ntz")
    weights = players.genre_weights(lib, tax)
    w = weights.collect()[0].weights
    assert w == {"RPG": 1.0, "FPS": 0.5}
    sens = spark.createDataFrame([("u1", 20.0)], "steam_id string, sensitivity double")
    cands = spark.createDataFrame(
        [("u1", 1, "gx", "Dark Souls", 9, 80.0, "ok", 60.0, 0, 60.0, 60.0)],
        "steam_id string, cand_rank int, game_id string, title string, appid int, ml_score double, "
        "reason string, current_price double, discount_pct int, min_price double, avg_price double")
    rec = recommend.recommend(cands, weights, sens, tax).collect()[0]
    assert (rec.final_score, rec.affinity, rec.price_fit, rec.matched_genres) == (57.5, 1.0, 0.5, ["RPG"])


def test_catalog_merge_keeps_first_appid_and_last_title(spark):
    games = spark.createDataFrame([], GAME_CATALOG)
    t = dt.datetime(2024, 1, 1)
    updates = spark.createDataFrame(
        [("g", "a", "A", None, t, 1), ("g", "b", "B", 7, t, 2), ("g", "c", "C", 9, t, 3)],
        "game_id string, slug string, title string, appid int, fetched_at timestamp_ntz, response_id long")
    row = merges.upsert_games(games, updates, AS_OF).collect()[0]
    assert (row.title, row.appid) == ("C", 7)
    again = merges.upsert_games(merges.upsert_games(games, updates, AS_OF), updates, AS_OF).collect()[0]
    assert tuple(again) == tuple(row)


def test_purge_keeps_unknown_shops(spark):
    rows = [("g", "2024-01-01", 1, 0, 61, None), ("g", "2024-01-02", 1, 0, -1, "Steam"),
            ("g", "2024-01-03", 1, 0, 35, "GOG"), ("g", "2024-01-04", 1, 0, 35, None)]
    history = _prices(spark, rows)
    assert prices.primary_store_prices(history).count() == 2
    kept = merges.purge_other_stores(history)
    assert sorted(r.shop_id for r in kept.collect()) == [-1, 35, 61]


def test_listable_and_top_deals_tie_order(spark):
    games = spark.createDataFrame(
        [("a", "a", "Alpha", 1, None), ("b", "b", "b", 2, None), ("c", "c", "", 3, None),
         ("d", "d", "Delta", None, None), ("e", "e", "  ", 5, None)], GAME_CATALOG)
    assert sorted(r.id for r in catalog.listable_games(games).collect()) == ["a", "e"]
    rows = [("a", "2024-01-01", 5, 50, 61, "Steam"), ("e", "2024-01-01", 5, 50, 61, "Steam")]
    top = catalog.top_deals(games, _prices(spark, rows)).collect()
    assert [(r.rank, r.id) for r in top] == [(1, "a"), (2, "e")]


def test_game_detail_nests_the_flat_results(spark, sf001):
    from dealscope.plans import catalog as catalog_jobs
    from dealscope.plans import prices as price_jobs
    detail = {r.game_id: r for r in catalog_jobs.game_detail(spark, sf001).collect()}
    stats = {r.game_id: r for r in price_jobs.price_stats(spark, sf001).collect()}
    lows = {r.game_id: r.days_since_low for r in price_jobs.days_since_low(spark, sf001).collect()}
    months = {}
    for r in price_jobs.seasonal_patterns(spark, sf001).collect():
        months.setdefault(r.game_id, []).append((r.month, r.avg_discount, r.sample_size, r.min_price))
    catalog_ids = {r.id for r in catalog.listable_games(
        spark.read.parquet(sf001 + "/game_catalog.parquet")).collect()}
    assert catalog_ids <= set(detail)
    for gid, row in detail.items():
        if gid in stats:
            assert tuple(row.stats) == tuple(stats[gid])[1:]
            assert row.days_since_low == lows[gid]
        else:
            assert row.stats is None and row.days_since_low is None
        assert [tuple(m) for m in row.seasonal] == sorted(months.get(gid, []))


def test_merges_keep_an_unknown_creation_time(spark):
    games = spark.createDataFrame([("g", "s", "T", 1, None)], GAME_CATALOG)
    updates = spark.createDataFrame([("new", "n", "N", 2, dt.datetime(2024, 1, 1), 1)],
                                    "game_id string, slug string, title string, appid int, "
                                    "fetched_at timestamp_ntz, response_id long")
    made = {r.id: r.created_at for r in merges.upsert_games(games, updates, AS_OF).collect()}
    assert made["g"] is None and made["new"] is not None
    players = spark.createDataFrame(
        [("1", "a", "", "", None, None)], "steam_id string, display_name string, avatar_url string, "
        "profile_url string, last_login timestamp_ntz, created_at timestamp_ntz")
    profiles = players.limit(0)
    assert merges.upsert_players(players, profiles, AS_OF).collect()[0].created_at is None


def test_audit_lists_every_orphan(spark):
    games = spark.createDataFrame([(f"g{i}", None, f"g{i}", None, None) for i in range(30)], GAME_CATALOG)
    report = catalog.audit_catalog(games, _prices(spark, [("g1", "2024-01-01", 5, 50, 61, "Steam")]))
    assert report.filter("section = 'orphan'").count() == 30
    assert report.filter("section = 'health' and name = 'total_games'").collect()[0].value == 30


def test_top_signals_order_and_defaults(spark):
    games = spark.createDataFrame([("a", "a", "A", 1, None), ("b", "b", "B", 2, None),
                                   ("c", "c", "C", 3, None), ("d", "d", "d", 4, None)], GAME_CATALOG)
    scores = spark.createDataFrame(
        [("a", 50, "BUY", "r"), ("b", 70, "BUY", "r"), ("c", 90, "WAIT", "r"), ("d", 99, "BUY", "r")],
        "game_id string, score int, signal string, reason string")
    top = catalog.top_signals(scores, games, _prices(spark, [("b", "2024-01-01", 5, 50, 61, "Steam")]))
    assert [(r.rank, r.id, float(r.current_price), r.discount_pct) for r in top.collect()] == [
        (1, "b", 5.0, 50), (2, "a", 0.0, 0)]


def test_candidates_skip_known_games_in_tasks_of_few_players(spark, monkeypatch):
    # Made-up players: one knows most of the list's head, one knows games far down, one nothing.
    monkeypatch.setattr(recommend, "PLAYERS_PER_TASK", 0.125)
    games = spark.createDataFrame([(f"g{i:02}", f"Game {i}", i // 2) for i in range(20)], "id string, title string, appid int")
    preds = spark.createDataFrame([(f"g{i:02}", "BUY", "r") for i in range(20)], "game_id string, signal string, reason string")
    preds = preds.withColumn("score", F.lit(70).cast("decimal(5,2)"))
    known = {"a": [0, 1, 1, 3, 9], "b": [8, 9], "c": []}
    players = spark.createDataFrame([(p,) for p in known], "steam_id string")
    owned = spark.createDataFrame([(p, a) for p, apps in known.items() for a in apps], "steam_id string, appid int")
    prices = spark.createDataFrame([], PRICE_HISTORY)
    found = recommend.recommendation_candidates(players, owned, preds, games, prices, pool=5)
    expected = {(p, n + 1, f"g{i:02}") for p, apps in known.items()
                for n, i in enumerate([i for i in range(20) if i // 2 not in apps][:5])}
    assert {tuple(r) for r in found.select("steam_id", "cand_rank", "game_id").collect()} == expected
    assert found.rdd.getNumPartitions() == 24
