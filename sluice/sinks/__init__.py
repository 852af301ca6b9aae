"""Sinks: file datasets, catalog and JDBC tables, run metrics and rejects."""
