"""Lightweight models of trading activity, trained with Spark on features aggregated from trades."""
