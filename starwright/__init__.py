"""Starwright: Spark ETL that builds a validated star schema from raw operational extracts."""

__version__ = "0.1.0"
