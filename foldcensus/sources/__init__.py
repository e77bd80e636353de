"""Readers that turn Parquet tables, folders of files and feeds into DataFrames."""
