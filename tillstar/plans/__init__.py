"""Batch jobs that load and maintain the star schema. Each is safe to rerun after a failure."""
