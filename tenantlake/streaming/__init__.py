"""Structured Streaming jobs: the continuous forms of the log pipeline, the
account table, health tracking, access alerts and broker intake.

Every job takes a checkpoint folder, so a stopped job restarts where it left
off. Sinks are either Spark's exactly-once file sinks or ``foreachBatch``
writers that overwrite one folder per ``batch_id``, so a replayed batch
replaces its own output instead of adding to it.
"""
