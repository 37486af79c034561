"""Structured Streaming jobs. Each `start_...` returns running queries that resume from a checkpoint."""
