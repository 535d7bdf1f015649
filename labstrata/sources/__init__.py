"""Readers and ingestion jobs: source tables, CSV exports, JSON archives, CDC lakes and JDBC."""
