"""Everything known of a tenant: its daily activity over all sources, and the
removal of its data once its account is purged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.timecols import utc_day
from .logs import json_events, with_parsed
from .messages import first_of_retries, usage_records

MEASURES = ["n_logs", "n_errors", "n_messages", "usage_bytes", "n_secret_accesses"]


def _daily(rows: DataFrame, tenant: Column, ts: str, **measures: Column) -> DataFrame:
    """Sums per tenant and day of one source, small enough to join the others'."""
    named = rows.select(tenant.alias("tenant"), utc_day(F.col(ts)).alias("day"),
                        *[m.cast("long").alias(name) for name, m in measures.items()])
    return named.filter(F.col("tenant").isNotNull()).groupBy("tenant", "day").agg(
        *[F.sum(name).alias(name) for name in measures])


def daily_profile(logs: DataFrame, messages: DataFrame, audit: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per tenant and day: log records, errors, messages, reported bytes and
    secret accesses, redelivered ones once, with the account's status."""
    one, kept = F.lit(1), first_of_retries(messages)
    parts = F.split("path", "/")
    secret_tenant = F.when((F.get(parts, 2) == "tenants") & (F.get(parts, 3) != ""), F.get(parts, 3))
    sources = [
        _daily(json_events(logs), F.col("tenant"), "event_ts", n_logs=one, n_errors=F.col("is_error")),
        _daily(kept, F.col("key").cast("string"), "timestamp", n_messages=one),
        _daily(usage_records(kept), F.col("tenant"), "timestamp", usage_bytes=F.col("bytes")),
        _daily(audit.filter(F.col("operation") != "login"), secret_tenant, "ts", n_secret_accesses=one),
    ]
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source, allowMissingColumns=True)
    daily = rows.groupBy("tenant", "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
    status = F.when(F.col("deleted").eqNullSafe(True), F.lit("deleted")).otherwise(F.lit("live"))
    known = accounts.select(F.col("schema_name").alias("tenant"), status.alias("account_status"))
    return daily.join(known, "tenant", "left").fillna("unknown", ["account_status"])


def log_tenant(logs: DataFrame) -> DataFrame:
    """``logs`` with the tenant that each JSON record names."""
    parsed = with_parsed(logs)
    return parsed.withColumn("_tenant", F.when(F.col("is_obj"), J.string_at(F.col("doc"), "$.tenant"))).drop("doc", "is_obj")


def message_tenant(messages: DataFrame) -> DataFrame:
    """``messages`` with the tenant that their key names."""
    return messages.withColumn("_tenant", F.col("key").cast("string"))


def secret_tenant(ops: DataFrame) -> DataFrame:
    """``ops`` with the tenant whose folder (``tenants/<name>/``) the path lies in."""
    parts = F.split("path", "/")
    return ops.withColumn("_tenant", F.when((F.size(parts) > 2) & (parts[0] == "tenants"), parts[1]))


def without_tenants(rows: DataFrame, purged: DataFrame) -> DataFrame:
    """``rows`` (with ``_tenant``) but those of the ``purged`` tenants."""
    names = purged.select(F.col("schema_name").alias("_tenant"))
    return rows.join(names, "_tenant", "left_anti").drop("_tenant")


def removed_rows(rows: DataFrame, purged: DataFrame, store: str) -> DataFrame:
    """How many of ``rows`` (with ``_tenant``) belong to each purged tenant."""
    counts = rows.groupBy(F.col("_tenant").alias("schema_name")).agg(F.count(F.lit(1)).alias("n_removed"))
    return purged.select("schema_name").join(counts, "schema_name", "left").select(
        "schema_name", F.lit(store).alias("store"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
