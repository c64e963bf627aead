"""Batch and streaming ETL for a currency-trading back office, built on PySpark."""

__version__ = "0.1.0"
