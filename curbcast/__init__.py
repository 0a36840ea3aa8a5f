"""Hourly pickup demand forecasting on Spark, from raw trips to model monitoring."""

__version__ = "0.1.0"
