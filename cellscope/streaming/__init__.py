"""Structured Streaming jobs: ingest, conditioning, live feed, latest status, series and forecasts."""
