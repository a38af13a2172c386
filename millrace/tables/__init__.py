"""Zones and tables on plain Parquet or ORC, registered in Spark's catalog.

Every write follows the same pattern: Spark writes to a staging directory, and a rename commits it.
Existing files are never overwritten or deleted. Each table has one writer at a time.
"""
