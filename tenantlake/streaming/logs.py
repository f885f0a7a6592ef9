"""The continuous log pipeline: ingest into the daily store, live daily
volumes, and redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.patterns import matches_collector
from ..functions.timecols import event_time, utc_day
from ..operators.logs import index_name
from .runtime import batch_folder, fan_out, run_to_end, start, write_batch

STORE_COLUMNS = ["record_id", "received_at", "event_ts", "tag", "container", "record", "corrupt",
                 "log_name", "log_type", "log_date", "index_name"]


def enrich(logs: DataFrame, prefix: str = "logs", pattern: str = "*.**", log_type: str = "access_log") -> DataFrame:
    """Records the route accepts, with event time, day, index name and a
    corrupt flag. Corrupt records are kept unchanged."""
    routed = logs.filter(matches_collector(F.col("tag"), pattern))
    enriched = routed.select(
        "record_id", "received_at", event_time().alias("event_ts"), "tag", "container", "record",
        (~J.is_object(F.col("record"))).alias("corrupt"),
        F.col("tag").alias("log_name"), F.lit(log_type).alias("log_type"),
    )
    enriched = enriched.withColumn("log_date", utc_day(F.col("event_ts")))
    return enriched.withColumn("index_name", index_name(prefix, F.col("log_date")))


def ingest_daily(stream: DataFrame, store: str, echo: str, checkpoint: str, prefix: str = "logs",
                 once: bool = True):
    """Run the pipeline: every record into the store under its UTC event day
    (however late it is), and the same records echoed as JSON lines.

    The stream is read and parsed once for both. Within a day, and in the echo,
    each micro-batch has a folder of its own, which a repeated one replaces.
    """
    def store_days(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("log_date", "batch_id").parquet(store)

    def echo_lines(rows: DataFrame, batch_id: int) -> None:
        rows.select(F.to_json(F.struct(*STORE_COLUMNS)).alias("value")).write.mode("overwrite").text(
            batch_folder(echo, batch_id))

    return fan_out(enrich(stream, prefix), [store_days, echo_lines], checkpoint, once)


STORE_SCHEMA = (
    "record_id long, received_at timestamp, event_ts timestamp, tag string, container string, record string, "
    "corrupt boolean, log_name string, log_type string, index_name string, log_date date"
)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The daily store as written by ``ingest_daily`` (or a compacted copy)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


LINE_SCHEMA = "event_ts timestamp, tag string, record string, tagged boolean, log_date date"


def store_lines(lines: DataFrame, store: str, checkpoint: str, once: bool = True):
    """Store parsed log lines by ``log_date``, each exactly once over any restart."""
    query = start(lines.writeStream.format("parquet").partitionBy("log_date").option("path", store), checkpoint, once)
    if once:
        run_to_end(query)
    return query


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines as written by ``store_lines``."""
    return spark.read.schema(LINE_SCHEMA).parquet(store)


VOLUME_SCHEMA = "window_start timestamp, window_end timestamp, tag string, n_records bigint"


def stream_volume(stream: DataFrame, out: str, checkpoint: str, lateness: str = "11 days", once: bool = True):
    """Per-day, per-tag record counts kept current as records arrive.

    Tumbling one-day windows on event time (UTC midnight), updated in place;
    records behind the watermark (``lateness`` behind the newest event) may
    be left out. Every micro-batch writes its changed windows to a folder of
    its own; the current counts are each window's latest row.
    """
    counts = (
        stream.select(event_time().alias("event_ts"), "tag")
        .withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 day"), "tag")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "tag", "n_records")
    )
    query = start(counts.writeStream.outputMode("update")
                  .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)), checkpoint, once)
    if once:
        run_to_end(query)
    return query


DEDUP_SCHEMA = "record_id long, received_at timestamp, ts timestamp, tag string, container string, record string"


def dedup_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Store each forwarder record id once: the first copy to arrive (among
    copies arriving together: earliest ``received_at``, then smallest ``ts``
    with NULL last, then tag, then record bytes).

    A streaming aggregation keyed by record id keeps, in Spark's state store,
    each id's best copy and the first and last micro-batch that saw it (the
    micro-batch time, which ``current_timestamp`` fixes per batch). Each
    micro-batch writes, to a folder named by its id, only the ids it saw for
    the first time; lookups cost O(1) per record however large the store
    grows, and a replayed batch overwrites its own folder.
    """
    order = F.struct(F.col("received_at"), F.col("ts").isNull(), F.col("ts"), F.col("tag"),
                     F.col("record").cast("binary"))
    best = (
        stream.select("record_id", "received_at", "ts", "tag", "container", "record",
                      F.current_timestamp().alias("_seen"))
        .groupBy("record_id")
        .agg(F.min_by(F.struct("received_at", "ts", "tag", "container", "record"), order).alias("_r"),
             F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    )

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = df.filter(F.col("_first") == F.col("_last")).select("record_id", "_r.*")
        write_batch(fresh, out, batch_id)

    query = start(best.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)
    if once:
        run_to_end(query)
    return query
