"""Batch jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame.  Jobs that write (stores, rejects, commits, cells)
write under a fresh folder of the session's shared checkpoint directory and
return what they wrote, read back from there.
"""
