"""The continuous jobs, each run over everything available and stopped, then
read back from its sink. Checkpoints and sinks live in a fresh run folder
under the session's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import messages as M
from ..operators.compaction import compact_days
from ..session import configure, run_dir
from ..sources.streams import hub_messages, read_log_lines, read_topic, shard_messages
from ..sources.tables import read_table
from ..streaming import accounts as SA
from ..streaming import alerts, intake
from ..streaming import health as SH
from ..streaming import logs as SL
from ..streaming.runtime import latest_per_key, read_batches, read_stream

COMPACTION_CUTOFF = "2025-02-20"


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    configure(spark)
    root = run_dir(spark, job)
    return root, os.path.join(root, "checkpoint")


def ingest_store(spark: SparkSession, base_dir: str, root: str) -> str:
    """Run the log pipeline over ``log_records`` into ``root``; return the store path."""
    store, echo = os.path.join(root, "store"), os.path.join(root, "echo")
    SL.ingest_daily(read_stream(spark, base_dir, "log_records"), store, echo, os.path.join(root, "checkpoint"))
    return store


def log_ingest_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log record enriched and stored under its UTC event day (with an
    echo copy); returns the store read back."""
    root, _ = _folders(spark, "log_ingest_daily")
    return SL.read_store(spark, ingest_store(spark, base_dir, root))


def log_line_intake(spark: SparkSession, lines: str) -> DataFrame:
    """Tagged log lines of the text files in folder ``lines``, stored under their
    UTC event day; lines without a tag are kept apart from any day."""
    root, checkpoint = _folders(spark, "log_line_intake")
    store = os.path.join(root, "store")
    SL.store_lines(read_log_lines(spark, lines), store, checkpoint)
    return SL.read_lines(spark, store)


def log_day_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the daily store before the cutoff, rewritten compactly into a
    new folder; returns the compacted rows read back."""
    root, _ = _folders(spark, "log_day_compaction")
    store = ingest_store(spark, base_dir, root)
    out = os.path.join(root, "compacted")
    compact_days(SL.read_store(spark, store), COMPACTION_CUTOFF, out)
    cols = ["record_id", "received_at", "event_ts", "tag", "container", "record", "corrupt", "log_date",
            "index_name"]
    return SL.read_store(spark, out).select(*cols)


def stream_log_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day, per-tag counts kept current while records stream in."""
    root, checkpoint = _folders(spark, "stream_log_volume")
    out = os.path.join(root, "updates")
    SL.stream_volume(read_stream(spark, base_dir, "log_records"), out, checkpoint)
    return latest_per_key(read_batches(spark, out, SL.VOLUME_SCHEMA), ["window_start", "tag"]).select(
        "window_start", "window_end", "tag", "n_records")


def log_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each forwarder record id stored once from the log stream."""
    root, checkpoint = _folders(spark, "log_dedup_stream")
    out = os.path.join(root, "store")
    SL.dedup_stream(read_stream(spark, base_dir, "log_records"), out, checkpoint)
    return read_batches(spark, out, SL.DEDUP_SCHEMA).drop("batch_id")


def account_change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounts table kept current from the change stream."""
    root, checkpoint = _folders(spark, "account_change_stream")
    SA.change_stream(read_stream(spark, base_dir, "account_changes"), os.path.join(root, "versions"), checkpoint)
    return SA.current_table(spark, os.path.join(root, "versions")).select(
        "schema_id", "account_id", "name", "country", "state", "city", "schema_name", "details",
        "created_at", "updated_at", "deleted", "deleted_at")


def health_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target health changes emitted from the probe stream."""
    root, checkpoint = _folders(spark, "health_stream")
    out = os.path.join(root, "changes")
    SH.health_stream(spark, read_stream(spark, base_dir, "probes"), out, checkpoint)
    return spark.read.parquet(out).select("target", "probe_id", "ts", "state")


def denied_access_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Denied secret accesses emitted as the audit log streams in."""
    root, checkpoint = _folders(spark, "denied_access_stream")
    out = os.path.join(root, "denied")
    alerts.denied_stream(read_stream(spark, base_dir, "audit_log"), out, checkpoint)
    return spark.read.parquet(out).select("audit_id", "ts", "holder", "operation", "path", "rule")


def topic_decode(spark: SparkSession, base_dir: str, source: dict | None = None) -> DataFrame:
    """Broker messages decoded from the stream with the schema registry.
    ``source`` names a topic for ``read_topic``; else ``topic_messages`` is streamed."""
    root, checkpoint = _folders(spark, "topic_decode")
    out = os.path.join(root, "decoded")
    registry = read_table(spark, base_dir, "schema_registry")
    messages = read_topic(spark, source) if source else read_stream(spark, base_dir, "topic_messages")
    intake.decode_stream(messages, registry, out, checkpoint)
    return spark.read.parquet(out).select("topic", "partition", "offset", "tenant", "schema_id", "subject",
                                          "status", "fields")


def hosted_stream_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenants' records from both hosted stream services, decoded as they arrive;
    records that a restarted reader delivered again count once."""
    root, checkpoint = _folders(spark, "hosted_stream_intake")
    out = os.path.join(root, "records")
    records = shard_messages(read_stream(spark, base_dir, "shard_records")).unionByName(
        hub_messages(read_stream(spark, base_dir, "hub_events")))
    intake.hosted_stream(records, out, checkpoint)
    return M.first_deliveries(spark.read.parquet(out))


def tenant_usage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tenant usage kept current from the usage topic."""
    root, checkpoint = _folders(spark, "tenant_usage_stream")
    out = os.path.join(root, "updates")
    intake.usage_stream(read_stream(spark, base_dir, "topic_messages"), out, checkpoint)
    return latest_per_key(read_batches(spark, out, intake.USAGE_SCHEMA), ["tenant", "day"]).select(
        "tenant", "day", "bytes", "records", "n_messages")
