"""dealscope: video-game price-history analytics on Spark.

Turns a catalog of games, their price observations at many shops, cached buy-timing
scores, player libraries and wishlists, and landed API responses into price statistics,
seasonal sale patterns, deal rankings, next-sale estimates, buy-timing scores (rules or
boosted trees), personalised recommendations and price alerts, for every game and
player at once.

Layout:
    sources/    typed table scans and parsers for landed JSON responses
    functions/  shared column expressions (rounding, elapsed days, store test, genres)
    operators/  DataFrame operators, one function per computation
    plans/      runnable jobs: load tables from a folder, run an operator, write snapshots
    streaming/  Structured Streaming jobs (ingest, rescoring, alert cooldown)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
