"""Structured Streaming jobs over file sources.

Each ``start_`` function returns a running query that checkpoints its progress. Without an ``interval``,
the query processes the available files and stops, which suits scheduled runs. With an interval such as
``"1 hour"``, it keeps running.

Jobs that accept arbitrarily late data keep their state in the target table rather than the state store, where
it could never be evicted. Each micro-batch then reads only the affected partitions.
"""
