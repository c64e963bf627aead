"""Reports on the back-office tables. Each takes a SparkSession and the data directory."""
