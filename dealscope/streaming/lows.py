"""Notices to players when a game they wish for becomes cheaper than ever before.

Price rows arrive in the order of their ids. What has to be known of the earlier ones is one
row for each game: the lowest price and the latest time. Each micro-batch writes its notices,
and then that state, to new folders named by its number. A batch that is repeated after a
failure starts from the state of the batch before it, and of its folders only one is read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.operators.prices import primary_store_prices
from dealscope.plans.store import list_children
from dealscope.sources.schemas import PRICE_HISTORY

STATE = "game_id string, low decimal(10,2), latest timestamp_ntz"
NOTICES = ("steam_id string, appid int, game_id string, price_id long, ts timestamp_ntz, "
           "price_usd decimal(10,2), previous_low decimal(10,2)")
#: Rows of a game whose ids agree above this many bits are sorted in one task.
BLOCK_BITS = 16


def new_lows(prices: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The price rows below all that arrived before them, and the state after these rows.

    Rows older than an earlier arrival are no new lows, but later prices must beat them too.
    A block of ids needs only the lowest price and latest time of the blocks before it, so
    the rows of a game are spread over tasks."""
    rows = prices.filter("price_usd > 0").select(
        "game_id", "id", "ts", "price_usd", F.shiftright("id", BLOCK_BITS).alias("block"))
    blocks = rows.groupBy("game_id", "block").agg(
        F.min("price_usd").alias("low"), F.max("ts").alias("latest")).unionByName(
            state.withColumn("block", F.lit(-1).cast("long")))
    earlier = Window.partitionBy("game_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("game_id", "block", F.min("low").over(earlier).alias("low"),
                           F.max("latest").over(earlier).alias("latest"))
    within = Window.partitionBy("game_id", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(before, ["game_id", "block"]).select(
        "game_id", F.col("id").alias("price_id"), "ts", "price_usd",
        F.least("low", F.min("price_usd").over(within)).alias("previous_low"),
        F.greatest("latest", F.max("ts").over(within)).alias("latest"))
    after = blocks.groupBy("game_id").agg(F.min("low").alias("low"), F.max("latest").alias("latest"))
    return found.filter("price_usd < previous_low and ts >= latest").drop("latest"), after


def _finished(spark: SparkSession, root: str) -> dict[int, str]:
    """One finished folder for each micro-batch."""
    return {int(name.split("-")[0]): os.path.join(root, name)
            for name, done in sorted(list_children(spark, root)) if done}


def run_new_lows(spark: SparkSession, source: str, games: DataFrame, wishlist: DataFrame, root: str,
                 checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all new price files under ``source``, resuming from ``checkpoint``; returns every
    notice so far. ``root`` holds the notices and the state and belongs to this checkpoint."""
    reader = spark.readStream.schema(PRICE_HISTORY)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    wishes = games.select(F.col("id").alias("game_id"), "appid").join(
        wishlist.select("steam_id", "appid", "added_at"), "appid")

    def notify(batch: DataFrame, number: int) -> None:
        states = {n: path for n, path in _finished(spark, f"{root}/state").items() if n < number}
        state = spark.read.schema(STATE).parquet(states[max(states)]) if states else spark.createDataFrame([], STATE)
        lows, after = new_lows(batch, state)
        folder = f"{number:020d}-{uuid.uuid4().hex}"
        lows.join(wishes, "game_id").filter("added_at is null or added_at <= ts").select(
            "steam_id", "appid", "game_id", "price_id", "ts", "price_usd", "previous_low").write.parquet(
                f"{root}/notices/{folder}")
        after.write.parquet(f"{root}/state/{folder}")

    query = (primary_store_prices(reader.parquet(source)).writeStream.foreachBatch(notify)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    notices = list(_finished(spark, f"{root}/notices").values())
    return spark.read.schema(NOTICES).parquet(*notices) if notices else spark.createDataFrame([], NOTICES)
