"""Demand analytics and forecasting for route sales, on Apache Spark."""

__version__ = "0.1.0"
