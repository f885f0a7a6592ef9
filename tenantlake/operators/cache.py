"""Cache server rules applied to the cache's telemetry in the logs:
client output-buffer limits and the slow log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from .logs import one_per_record_id, with_parsed
from .sequences import ordered_scan

CLIENTS_TAG = "cache.clients"
SLOWLOG_TAG = "cache.slowlog"

# Output-buffer limits per client class: hard MB, soft MB, soft seconds.
# Zero disables a limit.
BACKLOG_LIMITS = [
    ("normal", 0, 0, 0),
    ("replica", 256, 64, 60),
    ("pubsub", 32, 8, 60),
]


def backlog_limits(spark: SparkSession, rows=BACKLOG_LIMITS) -> DataFrame:
    return spark.createDataFrame(rows, "class string, hard_mb int, soft_mb int, soft_s int")


def _telemetry(logs: DataFrame, tag: str) -> DataFrame:
    parsed = with_parsed(
        logs.filter((F.col("tag") == tag) & F.col("ts").isNotNull())
        .select("record_id", "received_at", "ts", "tag", "record")
    )
    return parsed.filter("is_obj")


def client_samples(logs: DataFrame) -> DataFrame:
    """Client backlog samples: one per record id, with every field typed."""
    doc = F.col("doc")
    samples = _telemetry(logs, CLIENTS_TAG).select(
        "record_id", "received_at", "ts", "tag", "record",
        J.string_at(doc, "$.server").alias("server"),
        J.string_at(doc, "$.client").alias("client"),
        J.string_at(doc, "$.class").alias("class"),
        J.integer_at(doc, "$.backlog_mb", "int").alias("backlog_mb"),
    ).filter("server is not null and client is not null and class is not null and backlog_mb is not null")
    return one_per_record_id(samples).select("record_id", "server", "client", "class", "ts", "backlog_mb")


def backlog_breaches(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Samples at the hard limit, or in a run above the soft limit for longer
    than the soft time. Runs are per (server, client) in time order."""
    rated = samples.join(limits, "class", "left")
    soft_on = F.coalesce(F.col("soft_mb") > 0, F.lit(False))
    hard_on = F.coalesce(F.col("hard_mb") > 0, F.lit(False))
    rated = rated.withColumn("above", soft_on & (F.col("backlog_mb") >= F.col("soft_mb")))
    keys, order = ["server", "client"], ["ts", "record_id"]
    scanned = ordered_scan(rated, keys, order, lags={"prev_above": "above"})
    starts = F.col("above") & ~F.coalesce(F.col("prev_above"), F.lit(False))
    scanned = ordered_scan(scanned, keys, order,
                           lasts={"run_start": F.when(starts, F.col("ts"))})
    held_us = F.unix_micros("ts") - F.unix_micros("run_start")
    reason = (
        F.when(hard_on & (F.col("backlog_mb") >= F.col("hard_mb")), F.lit("hard"))
        .when(F.col("above") & (held_us > F.col("soft_s").cast("bigint") * 1_000_000), F.lit("soft"))
    )
    return (
        scanned.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("record_id", "server", "client", "class", "ts", "backlog_mb", "reason")
    )


def slowlog_entries(logs: DataFrame) -> DataFrame:
    """Slow-log entries: one per record id, with every field typed."""
    doc = F.col("doc")
    entries = _telemetry(logs, SLOWLOG_TAG).select(
        "record_id", "received_at", "ts", "tag", "record",
        J.string_at(doc, "$.server").alias("server"),
        J.integer_at(doc, "$.entry").alias("entry"),
        J.integer_at(doc, "$.duration_us").alias("duration_us"),
        J.string_at(doc, "$.command").alias("command"),
    ).filter("server is not null and entry is not null and duration_us is not null")
    return one_per_record_id(entries).select("record_id", "server", "ts", "entry", "duration_us", "command")


def slow_operations(entries: DataFrame, threshold_us: int = 10000, keep: int = 128) -> DataFrame:
    """Per server, the ``keep`` most recent entries at or over the threshold.

    A negative threshold disables the log; ``keep`` bounds each server's
    output, and Spark applies that bound on each partition before the shuffle.
    """
    if threshold_us < 0 or keep <= 0:
        return entries.limit(0).select(
            "server", F.lit(0).alias("recency_rank"), "record_id", "ts", "entry", "duration_us", "command")
    w = Window.partitionBy("server").orderBy(F.col("ts").desc(), F.col("record_id").desc())
    return (
        entries.filter(F.col("duration_us") >= threshold_us)
        .withColumn("recency_rank", F.row_number().over(w))
        .filter(F.col("recency_rank") <= keep)
        .select("server", "recency_rank", "record_id", "ts", "entry", "duration_us", "command")
    )
