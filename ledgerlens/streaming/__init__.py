"""Structured Streaming jobs over transfers and blocks arriving as files.

Every query keeps its progress in a checkpoint folder, so a restart after a
stop neither loses nor double-counts rows.  Alerts append to file sinks
(exactly once through the sink's commit log); running aggregates append the
rows changed by each micro-batch as one committed load per batch id (a
replayed batch commits a newer attempt that supersedes the first), and
readers keep the newest row per key.
"""
