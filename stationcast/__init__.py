"""Hourly weather-station analytics on Spark: ingest, cleaning, temperature models, diagnostics."""

__version__ = "0.1.0"
