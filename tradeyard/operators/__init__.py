"""Generic DataFrame transformations with no trade-specific logic."""
