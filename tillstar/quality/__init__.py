"""Data quality checks for constraints that a database would enforce but Parquet does not."""
