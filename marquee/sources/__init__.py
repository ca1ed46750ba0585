"""Reading and writing catalogue tables and reports: delimited text, CSV, Parquet."""
