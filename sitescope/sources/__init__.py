"""Readers and writers: declared table schemas, the CSV feed, JDBC, merged tables, models."""
