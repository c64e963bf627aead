"""Spark catalog utilities for table lookup, dataset discovery and registration."""
