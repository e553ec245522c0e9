"""Structured Streaming ingestion of landed collector files: parse, quarantine, land and publish."""
