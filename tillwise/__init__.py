"""Sales analytics, stream processing and demand forecasting for a retail chain, on Apache Spark."""

__version__ = "0.1.0"
