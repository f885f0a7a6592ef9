"""Streaming-engine instance states reported through the logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.timecols import seconds_between, ts_literal
from .logs import one_per_record_id, with_parsed
from .sequences import ordered_scan

# Declared instance states.
INSTANCE_STATES = ("running", "stopped", "upgrading", "failed")
# Declared sign-in providers.
AUTH_PROVIDERS = ("local", "microsoft", "google")

STATE_TAG = "engine.state"


def state_reports(logs: DataFrame) -> DataFrame:
    """Valid state reports: ``(record_id, ts, instance, state)``, one per record id."""
    parsed = with_parsed(
        logs.filter((F.col("tag") == STATE_TAG) & F.col("ts").isNotNull())
        .select("record_id", "received_at", "ts", "tag", "record")
    ).filter("is_obj")
    reports = parsed.select(
        "record_id", "received_at", "ts", "tag", "record",
        J.string_at(F.col("doc"), "$.instance").alias("instance"),
        J.string_at(F.col("doc"), "$.state").alias("state"),
    ).filter(F.col("instance").isNotNull() & F.col("state").isin(*INSTANCE_STATES))
    return one_per_record_id(reports).select("record_id", "ts", "instance", "state")


def instance_intervals(reports: DataFrame, as_of: str) -> DataFrame:
    """Collapse state reports into intervals per instance.

    Reports repeating the previous state are dropped; each remaining one opens
    an interval closed by the next. The open interval is ``current`` and its
    duration runs to ``as_of``.
    """
    keys, order = ["instance"], ["ts", "record_id"]
    with_prev = ordered_scan(reports, keys, order, lags={"prev_state": "state"})
    changes = with_prev.filter(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state")))
    with_next = ordered_scan(changes.drop("prev_state"), keys, order, leads={"end_ts": "ts"})
    current = F.col("end_ts").isNull()
    return with_next.select(
        "instance",
        F.col("ts").alias("start_ts"),
        "end_ts",
        "state",
        F.when(current, seconds_between(ts_literal(as_of), F.col("ts")))
        .otherwise(seconds_between(F.col("end_ts"), F.col("ts"))).alias("duration_s"),
        current.alias("current"),
    )


def label_violations(df: DataFrame, check: str, column: str, labels: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``labels`` (exact match; NULL passes), with counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*labels))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(check).alias("check"), "value", "n_rows")
    )


def enum_violations(logins: DataFrame, logs: DataFrame) -> DataFrame:
    """Sign-in providers and reported engine states outside their label sets."""
    parsed = with_parsed(logs.filter(F.col("tag") == STATE_TAG).select("record")).filter("is_obj")
    states = parsed.select(J.string_at(F.col("doc"), "$.state").alias("state"))
    return label_violations(logins, "provider", "provider", AUTH_PROVIDERS).unionByName(
        label_violations(states, "state", "state", INSTANCE_STATES))
