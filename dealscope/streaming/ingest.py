"""Streaming price ingest and rescoring of the games that gained rows.

Ingest reads landed responses as a stream and, per micro-batch, parses the price
payloads and appends rows whose key (game_id, ts, shop_id with NULL as -1) is not yet
stored. No watermark is used: backfilled observations of any age are accepted, and
duplicates are removed against the stored table rather than against streaming state.
Of streamed rows with the same key the one of the lowest response counts, whatever the
order in which files are delivered; rows stored before always stay.
A replayed micro-batch finds its rows already stored and appends nothing, so a restart
after a failure neither loses nor repeats rows.

Rescoring streams the folders the ingest appended (not the ingest's input), so a
replayed ingest batch that added nothing cannot hide a game that changed.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.operators import merges
from dealscope.operators.merges import APPENDED_PRICE_COLUMNS
from dealscope.plans.store import TableStore, staged
from dealscope.plans.sync import _store_scores
from dealscope.sources import payloads as parse
from dealscope.sources.schemas import LANDED_RESPONSES, PRICE_HISTORY


def run_price_ingest(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Process every available landed-response file under ``source`` (resuming from
    ``checkpoint``) into the store's price history."""
    reader = spark.readStream.schema(LANDED_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source).filter(F.col("feed") == "price_history")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        first = staged(merges.first_prices(parse.parse_price_payloads(batch)))
        stored, streamed = store.streamed_arrivals("price_history", near=first)
        new = merges.unseen_prices(stored, first)
        if streamed is not None:
            new = merges.earlier_than_streamed(new, streamed)
        numbered = merges.with_new_ids(new, store.highest_id("price_history"), merges.ARRIVAL)
        store.append_streamed("price_history", numbered, merges.ARRIVAL)

    query = (stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def appended_rows(store: TableStore) -> DataFrame:
    """Every price row the store appended on top of the base table."""
    rows = store.appended("price_history")
    if rows is None:
        rows = store.spark.createDataFrame([], PRICE_HISTORY)
    return rows.select(*APPENDED_PRICE_COLUMNS)


def run_rescore(spark: SparkSession, store: TableStore, checkpoint: str,
                as_of: str | _dt.datetime = DEFAULT_AS_OF) -> None:
    """Rescore (forced) every game that gained rows in the store's appended price folders."""
    source = os.path.join(store.root, "price_history", "*-append-*")
    stream = spark.readStream.schema(PRICE_HISTORY).parquet(source)

    def rescore(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("game_id").distinct()
        _store_scores(store, changed, as_of, force=True)

    query = (stream.writeStream.foreachBatch(rescore).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
