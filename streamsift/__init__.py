"""streamsift: message-log ingest and analytics on Spark DataFrames.

The package turns a landed message log (topic, partition, offset, key,
payload, time) into validated articles, keyed document stores, wide-column
cells, running counters, consumer positions and traffic reports.  Every job
is a DataFrame plan, so the same logic serves batch runs and Structured
Streaming micro-batches.
"""

__all__ = ["session"]
