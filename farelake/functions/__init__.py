"""Column expressions for parsing timestamps, numbers, CSV cells, JSON lines and Avro records."""
