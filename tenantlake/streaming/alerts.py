"""Alerts on the secret store's access log as it streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.access import POLICY, denied_accesses
from .runtime import run_to_end, start


def denied_stream(stream: DataFrame, out: str, checkpoint: str, policy=POLICY, once: bool = True):
    """Denied accesses to a file sink; each row is written exactly once."""
    query = start(denied_accesses(stream, policy).writeStream.format("parquet").option("path", out),
                  checkpoint, once)
    if once:
        run_to_end(query)
    return query
