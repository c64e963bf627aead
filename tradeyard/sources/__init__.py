"""Readers for files, relational databases and back-office tables, plus synthetic data sources."""
