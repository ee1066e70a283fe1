"""Declared schemas, readers, ingest jobs and sinks."""
