"""cellscope: battery-fleet telemetry analytics on Apache Spark.

Ingest, conditioning, status, history, feature engineering and
time-to-full / time-to-empty forecasting for a fleet of lithium cells,
expressed as DataFrame and Structured Streaming jobs keyed by device.
"""

__version__ = "0.1.0"
