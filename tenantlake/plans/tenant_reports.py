"""Jobs that bring a tenant's data from several tables together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as AC
from ..operators import health as H
from ..operators import tenants as T
from ..operators.logs import json_events
from ..operators.lineage import cut
from ..session import configure, run_dir, shared_root
from ..sources.tables import read_table
from .account_reports import AS_OF


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    shared_root(configure(spark))
    return [read_table(spark, base_dir, name) for name in names]


def tenant_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily logs, messages, usage and secret accesses of every tenant, with its account's status."""
    logs, messages, audit, changes = _tables(
        spark, base_dir, "log_records", "topic_messages", "audit_log", "account_changes")
    return T.daily_profile(logs, messages, audit, AC.replay(changes))


def tenant_data_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the log, message and secret stores anew without the rows of tenants
    whose accounts are purged; returns how many rows each of them lost."""
    logs, messages, ops, changes = _tables(
        spark, base_dir, "log_records", "topic_messages", "secret_ops", "account_changes")
    purged = cut(AC.replay(changes).filter(AC.is_purged(AS_OF, 7)).select("schema_name"))
    root = run_dir(spark, "tenant_data_erasure")
    report = None
    for store, rows in {"logs": T.log_tenant(logs), "messages": T.message_tenant(messages),
                        "secrets": T.secret_tenant(ops)}.items():
        T.without_tenants(rows, purged).write.parquet(os.path.join(root, store))
        removed = T.removed_rows(rows, purged, store)
        report = removed if report is None else report.unionByName(removed)
    return report


def outage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, failed requests and error logs during each outage of a target."""
    probes, requests, logs = _tables(spark, base_dir, "probes", "proxy_requests", "log_records")
    spells = cut(H.outages(H.health_states(probes, H.health_rules(spark))))
    failed = F.col("status").between(500, 599).cast("long")
    events = requests.select("ts", F.lit(1).alias("n_requests"), failed.alias("n_5xx"), F.lit(0).alias("n_error_logs"))
    errors = json_events(logs).filter("is_error").select(
        F.col("event_ts").alias("ts"), F.lit(0).alias("n_requests"), F.lit(0).alias("n_5xx"), F.lit(1).alias("n_error_logs"))
    return H.outage_impact(spells, events.unionByName(errors), ["n_requests", "n_5xx", "n_error_logs"])
