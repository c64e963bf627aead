"""Writers for files, catalog tables, relational databases and key-value stores."""
