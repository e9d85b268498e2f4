"""Structured Streaming jobs that keep the report tables current.

Sources are folders that receive Parquet files as the export lands. Each
job keeps its progress and aggregation state in a checkpoint folder, so it
can be stopped and restarted at any point. Stateful jobs emit updated
aggregates (complete values, not deltas), each micro-batch in a folder of
its own, so one replayed after a failure rewrites the same rows. Readers
take the newest row of each key.
"""
