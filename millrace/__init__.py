"""Lakehouse ingestion on PySpark: topics to raw tables, refined tables and live marts."""

__version__ = "0.1.0"
