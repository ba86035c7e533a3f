"""Predefined queries that run the jobs and operators on a directory of source tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables
use a new scratch directory and report on the written data. Each ``*_sql`` module provides
independent reference implementations in DuckDB SQL, which the tests use for expected results.
"""
