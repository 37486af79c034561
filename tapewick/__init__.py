"""Spark jobs that ingest market trades from a live feed, through a keyed log, into tables and candles."""

__version__ = "0.1.0"
