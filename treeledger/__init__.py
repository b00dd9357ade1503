"""Spark jobs that catalog large file trees, track their changes and keep photo galleries in sync."""

__version__ = "0.1.0"
