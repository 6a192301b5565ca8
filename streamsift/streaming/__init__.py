"""Structured Streaming jobs over the landed message log and flow log."""
