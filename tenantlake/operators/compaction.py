"""Compaction of the daily log store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stores import write_partitioned


def compact_days(store: DataFrame, before: str, out: str, rows_per_file: int = 2_000_000) -> None:
    """Rewrite every stored day before ``before`` into ``out``, partitioned by
    day, about ``rows_per_file`` rows per file. The source store is only read.

    A large day is split over many files written by many tasks; a small day
    makes one file.
    """
    old = store.filter(F.col("log_date") < F.to_date(F.lit(before)))
    write_partitioned(old, out, ["log_date"], rows_per_file)
