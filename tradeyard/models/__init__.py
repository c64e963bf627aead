"""Lightweight models fitted to the back-office tables using Spark aggregations."""
