"""Helpers for comparing query results with SQL statements run in DuckDB."""
