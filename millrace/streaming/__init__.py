"""Structured Streaming sinks and incrementally maintained materialized views."""
