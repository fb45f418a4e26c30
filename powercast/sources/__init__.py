"""Declared table schemas, Parquet and delimited-text readers."""
