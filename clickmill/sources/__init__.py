"""Readers and writers for CSV, JSON and the Parquet lake, on any Hadoop file system."""
