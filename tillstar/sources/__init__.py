"""Data sources and sinks: CSV directories, topics, databases and the warehouse's Parquet tables."""
