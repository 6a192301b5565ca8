"""Readers and writers: landed tables, message logs as batch or stream, keyed sinks."""
