"""Data sources: Kafka topics, the schema registry and Parquet files."""
