"""Daily retail fuel prices on Spark: medallion ETL, analytics, monitoring and forecasting."""

__version__ = "0.1.0"
