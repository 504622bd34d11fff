"""Spark jobs that build forecasting datasets and models from price bars."""

__version__ = "0.1.0"
