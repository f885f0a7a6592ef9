"""Broker intake: decoding messages as they arrive and live tenant usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import messages as M
from .runtime import run_to_end, start, write_batch


def hosted_stream(records: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Decode records of the hosted stream services into ``out``."""
    query = start(M.decode_hosted(records).writeStream.format("parquet").option("path", out), checkpoint, once)
    if once:
        run_to_end(query)
    return query


def decode_stream(stream: DataFrame, registry: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Decode every message with its registered schema into a file sink.

    Bad messages are kept and flagged, never failing the job; the sink is
    exactly-once, so a restart decodes no message twice.
    """
    decoded = M.decode_envelopes(stream, registry).drop("timestamp")
    query = start(decoded.writeStream.format("parquet").option("path", out), checkpoint, once)
    if once:
        run_to_end(query)
    return query


USAGE_SCHEMA = "tenant string, day date, bytes bigint, records bigint, n_messages bigint"


def usage_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Daily bytes and records per tenant, counting producer retries once.

    Retries (equal key and value) are dropped however late they come, so the
    state store keeps every message's key and value digest. The daily sums are
    kept current in update mode, each micro-batch writing its changed rows to
    a folder of its own.
    """
    usage = M.usage_records(stream).withColumn("message", F.sha2(F.to_json(F.struct("key", "value")), 256))
    unique = usage.dropDuplicates(["message"])
    daily = unique.groupBy("tenant", F.to_date("timestamp").alias("day")).agg(
        F.sum("bytes").alias("bytes"), F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("n_messages"))
    query = start(daily.writeStream.outputMode("update")
                  .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)), checkpoint, once)
    if once:
        run_to_end(query)
    return query
