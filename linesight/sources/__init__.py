"""Readers and writers: Parquet tables, text, CSV, JSON, JDBC, catalog and message queues."""
