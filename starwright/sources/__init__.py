"""Readers and writers for delivered files, workbooks, databases and Parquet tables."""
