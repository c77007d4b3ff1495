"""Jobs that run the streaming pipelines over a folder of stored tables to completion."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.expr import DEFAULT_AS_OF
from dealscope.plans.store import TableStore
from dealscope.session import work_dir
from dealscope.sources.tables import Tables, stream_path
from dealscope.streaming import alerts, ingest, lows


def _run_dir(spark: SparkSession, kind: str) -> str:
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def stream_price_ingest(spark: SparkSession, base: str, store_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the landed responses into the price history; returns every row added."""
    store = TableStore(spark, base, store_root)
    ingest.run_price_ingest(spark, stream_path(base, "landed_responses"), store,
                            checkpoint or _run_dir(spark, "checkpoints"))
    return ingest.appended_rows(store)


def stream_rescore_changed_games(spark: SparkSession, base: str, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                                 store_root: str | None = None) -> DataFrame:
    """Ingest the landed price responses as a stream, rescore the games that gained
    rows, and return the prediction table's final state."""
    store = TableStore(spark, base, store_root)
    ingest.run_price_ingest(spark, stream_path(base, "landed_responses"), store,
                            _run_dir(spark, "checkpoints"))
    ingest.run_rescore(spark, store, _run_dir(spark, "checkpoints"), as_of)
    return store.read("prediction_cache")


def stream_alert_cooldown(spark: SparkSession, base: str, log: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Run the alert cooldown over the stream of wishlist checks; returns all alerts."""
    return alerts.run_alert_cooldown(spark, stream_path(base, "wishlist_checks"),
                                     log or _run_dir(spark, "alerts"),
                                     checkpoint or _run_dir(spark, "checkpoints"))


def stream_new_lows(spark: SparkSession, base: str, root: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Stream the price history; returns a notice for each new low and player who wishes for the game."""
    t = Tables(spark, base)
    return lows.run_new_lows(spark, stream_path(base, "price_history"), t.game_catalog, t.player_wishlist,
                             root or _run_dir(spark, "new-lows"), checkpoint or _run_dir(spark, "checkpoints"))
