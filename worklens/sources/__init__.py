"""Readers and writers: input tables, the report store, JDBC targets and catalog tables."""
