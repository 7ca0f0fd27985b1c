"""Readers that load tables, directories and raw bytes into DataFrames."""
