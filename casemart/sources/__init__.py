"""Readers and writers: CSV files, relational databases, the Parquet lake and the warehouse catalog."""
