"""Tables stored as Parquet folders and committed by atomic rename. Tables never delete files."""
