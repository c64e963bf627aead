"""Cleaning rules, column mappings and target tables for each back-office input feed."""
