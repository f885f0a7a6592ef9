"""Time expressions. Days and hours are UTC; the jobs set the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(ts: str = "ts", received: str = "received_at") -> Column:
    """Producer time, or arrival time when the producer gave none."""
    return F.coalesce(F.col(ts), F.col(received))


def utc_day(ts: Column) -> Column:
    """Calendar day of ``ts`` (session zone is UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour."""
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def exact_seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ts_literal(text: str) -> Column:
    """A timestamp literal such as ``2025-03-03 00:00:00`` (UTC)."""
    return F.to_timestamp(F.lit(text))
