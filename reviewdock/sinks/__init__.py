"""Sinks for tables, window folders and upserted tables, all written through a `Load`."""
