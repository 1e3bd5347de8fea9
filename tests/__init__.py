"""Test suite: SQL comparisons in DuckDB, laws, edge cases and plan shapes."""
