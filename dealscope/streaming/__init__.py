"""Structured Streaming jobs: price ingest, rescoring of changed games, alert cooldown, new lows."""
