"""A Spark sales warehouse that builds a star schema and reports from denormalized sales records."""

__version__ = "0.1.0"
