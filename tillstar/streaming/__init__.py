"""Streaming jobs. Each resumes from its checkpoint and processes every message exactly once."""
