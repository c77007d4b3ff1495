"""Jobs that keep the stored tables in order: intake and audit of landed responses, compaction,
links, and the removal of false prices and of players who left."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF, is_primary_store, shop_order, ts_literal
from dealscope.operators import merges
from dealscope.operators.catalog import link_games_by_title as link
from dealscope.plans.store import TableStore, staged
from dealscope.plans.sync import append_price_rows, latest_profiles
from dealscope.session import new_run_dir
from dealscope.sources import payloads as parse
from dealscope.sources.schemas import TABLES
from dealscope.sources.tables import Tables


def _counted(**tables: DataFrame) -> DataFrame:
    """One row with the number of rows of each table."""
    rows = reduce(DataFrame.union, [t.select(F.lit(name).alias("name")) for name, t in tables.items()])
    return rows.agg(*[F.count(F.when(F.col("name") == name, 1)).alias(name) for name in tables])


def compact_price_history(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Write the next snapshot of the price history with each observation once; count rows.

    Of rows with equal game, time and shop, the one that arrived first stays as it is. The
    snapshot replaces all appended folders for later reads, while running reads keep theirs.
    It is split by month, so that appends read only the months of their own rows.
    """
    store = TableStore(spark, base, store_root)
    history = store.read("price_history")
    names = TABLES["price_history"].names
    first = history.groupBy("game_id", "ts", shop_order("shop_id").alias("shop")).agg(
        F.min(F.struct("id", *[n for n in names if n != "id"])).alias("row"), F.count(F.lit(1)).alias("copies"))
    after = store.write_snapshot("price_history", first.select("row.*"))
    return _counted(rows_before=history, rows_after=after).withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after"))


def audit_landed_responses(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """What each landed response yields: parsed, empty, invalid_json or http_error, and its rows.

    The rows are those that the feed's own parser returns. Responses that failed or hold no
    JSON are written with their body to ``quarantine``, by default a new folder in the shared
    working folder.
    """
    t = Tables(spark, base)
    responses = t.landed_responses
    parsers = [parse.parse_price_payloads(responses), parse.parse_catalog_lookups(responses),
               parse.parse_catalog_info(responses), parse.parse_store_offers(responses),
               parse.parse_owned_games(responses), parse.enrich_search_results(responses, t.game_catalog),
               parse.parse_wishlists(responses).filter(F.col("item_pos").isNotNull())]
    rows = parsers[0].select("response_id")
    for more in parsers[1:]:
        rows = rows.unionByName(more.select("response_id"))
    counts = rows.groupBy("response_id").agg(F.count(F.lit(1)).alias("parsed_rows"))
    checked = responses.withColumn("valid", parse.valid_json(F.col("body")).isNotNull())
    usable = F.when(F.col("valid"), F.col("body"))
    whole = (F.when(F.col("feed") == "player_summary", parse.has_player(usable).cast("long"))
             .when(F.col("feed") == "top_list", F.size(F.json_object_keys(usable)).cast("long")))
    outcome = F.when(F.col("http_status") != 200, "http_error").when(~F.col("valid"), "invalid_json")
    judged = checked.select("*", outcome.alias("fault"), whole.alias("whole_rows"))
    judged.filter(F.col("fault").isNotNull()).select(
        *responses.columns, F.col("fault").alias("outcome")).write.parquet(
            quarantine or new_run_dir(spark, "unusable-responses"))
    found = judged.drop("body").join(counts, "response_id", "left")
    parsed = F.when(F.col("fault").isNotNull(), F.lit(0)).otherwise(
        F.greatest(F.coalesce("whole_rows", "parsed_rows", F.lit(0)), F.lit(0))).cast("bigint")
    return found.select(
        "response_id", "feed", F.coalesce("fault", F.when(parsed == 0, "empty").otherwise("parsed")).alias("outcome"),
        parsed.alias("rows_parsed"))


def link_games_by_title(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Give games without an appid the one of the app with their title; write the next catalog."""
    store = TableStore(spark, base, store_root)
    games = store.read("game_catalog")
    apps = store.read("player_games").select("appid", F.col("game_title").alias("title")).unionByName(
        store.read("player_wishlist").select("appid", F.col("game_title").alias("title")))
    report = link(games, apps)
    linked = report.filter("status = 'linked'").select(F.col("game_id").alias("id"), F.col("appid").alias("found"))
    store.write_snapshot("game_catalog", games.join(linked, "id", "left").withColumn(
        "appid", F.coalesce("appid", "found")))
    return report


def load_new_responses(spark: SparkSession, base: str, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                       store_root: str | None = None) -> DataFrame:
    """Merge every landed response that no earlier run has merged into the five tables it feeds.

    Responses are recorded as applied only after all tables are written. Each merge gives the
    same table when it is repeated, so a run that stopped midway is simply run again.
    """
    store = TableStore(spark, base, store_root)
    new, applied = store.read("landed_responses"), store.appended("applied_responses")
    if applied is not None:
        new = new.join(applied, "response_id", "left_anti")
    new = staged(new)
    report = []

    def replace(name: str, keys: list[str], merge, rows: DataFrame) -> None:
        before = store.read(name)
        after = store.write_snapshot(name, merge(before, rows, as_of))
        values = F.struct(*[c for c in before.columns if c not in keys])
        both = before.select(*keys, values.alias("old")).join(after.select(*keys, values.alias("new")), keys)
        report.append((name, before, after.join(before, keys, "left_anti"),
                       both.filter(~F.col("old").eqNullSafe(F.col("new")))))

    replace("game_catalog", ["id"], merges.upsert_games, parse.parse_catalog_lookups(new))
    replace("players", ["steam_id"], merges.upsert_players, latest_profiles(new))
    replace("player_games", ["steam_id", "appid"], merges.upsert_library, staged(parse.parse_owned_games(new)))
    prices, wishes = store.read("price_history"), store.read("player_wishlist")
    added = append_price_rows(store, parse.parse_price_payloads(new), merges.ARRIVAL)
    report.append(("price_history", prices, added, added.limit(0)))
    added = store.append("player_wishlist", merges.new_wishlist_rows(wishes, parse.parse_wishlists(new), as_of))
    report.append(("player_wishlist", wishes, added, added.limit(0)))
    store.append("applied_responses", new)
    return reduce(DataFrame.unionByName, [
        _counted(rows_before=before, rows_added=more, rows_changed=changed).select(
            F.lit(name).alias("table_name"), "*", (F.col("rows_before") + F.col("rows_added")).alias("rows_after"))
        for name, before, more, changed in report])


def repair_missing_prices(spark: SparkSession, base: str, removed: str | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Take price rows whose price is missing out of the history; report the games that had some.

    These rows are written to ``removed``, by default a new folder in the shared working folder.
    """
    store = TableStore(spark, base, store_root)
    history = store.read("price_history").withColumn("lacking", merges.lacks_price())
    history.filter("lacking").drop("lacking").write.parquet(removed or new_run_dir(spark, "missing-prices"))
    store.write_snapshot("price_history", history.filter("not lacking"))
    price = F.when(is_primary_store(), F.col("price_usd"))
    return history.groupBy("game_id").agg(
        F.count(F.when(F.col("lacking"), 1)).alias("rows_removed"), F.min(price).alias("low_before"),
        F.min(F.when(~F.col("lacking"), price)).alias("low_after")).filter("rows_removed > 0")


#: Feeds whose responses are about the one player that their request key names.
PLAYER_FEEDS = ["owned_games", "wishlist", "player_summary"]


def erase_inactive_players(spark: SparkSession, base: str, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                           days: int = 730, store_root: str | None = None) -> DataFrame:
    """Remove players whose last login is over ``days`` old from every table; count the rows.

    Their landed responses go too, so that no later sync brings them back. The players table
    is written last: a run that stopped midway still finds them when it is run again.
    """
    store = TableStore(spark, base, store_root)
    limit = ts_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    expired = staged(store.read("players").filter(F.col("last_login") < limit).select("steam_id").distinct())
    report = []
    for name in ("landed_responses", "wishlist_checks", "player_wishlist", "player_games", "players"):
        before = store.read(name)
        if name == "landed_responses":
            personal = F.col("feed").isin(PLAYER_FEEDS)
            kept = before.filter(~personal).unionByName(before.filter(personal).join(
                expired, F.col("request_key") == F.col("steam_id"), "left_anti"))
        else:
            kept = before.join(expired, "steam_id", "left_anti")
        counts = _counted(rows_before=before, rows_after=store.write_snapshot(name, kept))
        report.append(counts.select(F.lit(name).alias("table_name"), "rows_before",
                                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"))
    return reduce(DataFrame.unionByName, report)
