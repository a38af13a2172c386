"""Column expressions for naming, timestamps, money, JSON, message framing and Avro."""
