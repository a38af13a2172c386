"""Batch and streaming jobs that read from topics or tables and write to tables."""
