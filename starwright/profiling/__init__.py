"""Data profiling for any set of flat tables, passed as a mapping from table name to DataFrame."""
