"""Runtime utilities for jobs: file system access, scratch storage, session configuration and concurrent actions."""
