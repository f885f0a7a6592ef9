"""Jobs over the secret store's write log and access log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access as A
from ..operators import secrets as S
from ..session import configure, run_dir
from ..sources.stores import write_partitioned
from ..sources.tables import read_table

AS_OF = "2025-03-03 00:00:00"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.version_history(_table(spark, base_dir, "secret_ops"))


def secret_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret path's numbered versions, rebuilt from the write log."""
    return _versions(spark, base_dir).select(
        "mount", "path", "version", "created_ts", "deleted", "destroyed", "data")


def secret_read_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each path's newest version, when it is readable."""
    return S.read_current(_versions(spark, base_dir))


def secret_read_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1 of every path, where it is still readable."""
    return S.read_version(_versions(spark, base_dir), 1)


def secret_patch_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each patch made a version, and the fields it made."""
    ops = _table(spark, base_dir, "secret_ops")
    return S.patch_results(ops, S.version_history(ops))


def secret_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per path: current version, write times, deleted and destroyed counts."""
    return S.metadata(_versions(spark, base_dir))


def secret_list_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and folders directly under ``tenants/`` per mount."""
    return S.list_children(_table(spark, base_dir, "secret_ops"), "tenants/")


def stale_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable current versions older than 14 days."""
    return S.stale_secrets(_versions(spark, base_dir), AS_OF, 14)


def policy_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The role policy's verdict and matching rule for every access."""
    return A.policy_decisions(_table(spark, base_dir, "audit_log"))


def least_privilege_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every holder the narrowest policy that still allows all it did, written as
    a table. All past accesses are then checked against that table; those whose
    verdict would change are written beside it, under ``changed_verdicts``."""
    audit = _table(spark, base_dir, "audit_log")
    root = run_dir(spark, "least_privilege_policies")
    written, policies = os.path.join(root, "policies"), A.least_privilege(audit)
    policies.write.parquet(written)
    policies = spark.read.schema(policies.schema).parquet(written)
    before = A.policy_decisions(audit).select("audit_id", F.col("allowed").alias("was_allowed"))
    after = A.decisions_by_table(audit, policies)
    after.join(before, "audit_id").filter("allowed != was_allowed").write.parquet(os.path.join(root, "changed_verdicts"))
    return policies


LEAST_PRIVILEGE_POLICIES_SQL = """
SELECT holder, regexp_extract(path, '^(?:.*/)?', 0, 's') || '*' AS pattern, list_sort(list(DISTINCT operation)) AS capabilities,
       count(*) AS n_accesses, max(ts) AS last_used
FROM audit_log
WHERE path IS NOT NULL AND (
  (operation = 'read' AND regexp_matches(path, '^ops/(data|metadata)/'))
  OR (operation IN ('create', 'update', 'read', 'delete', 'patch', 'list')
      AND regexp_matches(path, '^(user|edge)/(data|metadata|destroy)/')))
GROUP BY ALL
"""


def secret_access_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily allowed and denied accesses per holder and mount."""
    return A.access_summary(_table(spark, base_dir, "audit_log"))


def lease_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each access matched to its holder's latest login lease."""
    return A.lease_checks(_table(spark, base_dir, "audit_log")).select(
        "audit_id", "holder", "grant_id", "status")


def lease_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accesses per holder and day by lease status."""
    return A.lease_status_daily(A.lease_checks(_table(spark, base_dir, "audit_log")))


def audit_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows inside the seven-day window, kept in a store partitioned
    by day; the result is read back with the window's day filter, so expired
    days are pruned rather than read."""
    audit = _table(spark, base_dir, "audit_log").select("audit_id", "ts", "holder", "operation", "path")
    kept = A.retention_filter(audit, AS_OF, 7)
    out = os.path.join(run_dir(spark, "audit_retention"), "audit")
    by_day = kept.withColumn("day", F.to_date("ts"))
    write_partitioned(by_day, out, ["day"])
    stored = spark.read.schema(by_day.schema).parquet(out)
    first_day = F.to_date(F.lit(AS_OF)) - F.expr("INTERVAL 7 DAYS")
    return A.retention_filter(stored.filter(F.col("day") >= first_day), AS_OF, 7).select(
        "audit_id", "ts", "holder", "operation", "path")


# Reference SQL (DuckDB) for the access reports, used by the tests.

_POLICY = """
policy AS (SELECT * FROM (VALUES ('ops/data/*', ['read']), ('ops/metadata/*', ['read']),
  ('user/data/*', ['create', 'update', 'read', 'delete', 'patch', 'list']),
  ('user/metadata/*', ['create', 'update', 'read', 'delete', 'patch', 'list']),
  ('user/destroy/*', ['create', 'update', 'read', 'delete', 'patch', 'list']),
  ('edge/data/*', ['create', 'update', 'read', 'delete', 'patch', 'list']),
  ('edge/metadata/*', ['create', 'update', 'read', 'delete', 'patch', 'list']),
  ('edge/destroy/*', ['create', 'update', 'read', 'delete', 'patch', 'list'])) t(pattern, caps)),
acc AS (SELECT * FROM audit_log WHERE operation <> 'login' AND path IS NOT NULL),
best AS (SELECT a.audit_id, arg_max(p.pattern, length(p.pattern)) AS rule, arg_max(p.caps, length(p.pattern)) AS caps
         FROM acc a JOIN policy p ON starts_with(a.path, rtrim(p.pattern, '*')) GROUP BY a.audit_id),
decided AS (SELECT a.*, b.rule, coalesce(list_contains(b.caps, a.operation), false) AS allowed
            FROM acc a LEFT JOIN best b USING (audit_id))"""

POLICY_DECISIONS_SQL = "WITH " + _POLICY + """
SELECT audit_id, holder, operation, path, rule, allowed FROM decided
"""

SECRET_ACCESS_SUMMARY_SQL = "WITH " + _POLICY + """
SELECT holder, split_part(path, '/', 1) AS mount, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE allowed) AS n_allowed, count(*) FILTER (WHERE NOT allowed) AS n_denied
FROM decided GROUP BY 1, 2, 3
"""

_LEASES = """
ev AS (SELECT *, CASE WHEN operation = 'login' THEN 0 ELSE 1 END AS is_use FROM audit_log),
g AS (SELECT *, last_value(CASE WHEN is_use = 0 THEN audit_id END IGNORE NULLS)
                 OVER (PARTITION BY holder ORDER BY ts, is_use, audit_id ROWS UNBOUNDED PRECEDING) AS grant_id
      FROM ev),
u AS (SELECT g.audit_id, g.holder, g.ts, g.grant_id, gr.ts AS grant_ts,
             least(coalesce(gr.ttl_s, 86400), 259200) AS ttl
      FROM g LEFT JOIN audit_log gr ON gr.audit_id = g.grant_id WHERE g.is_use = 1),
checked AS (SELECT *, CASE WHEN grant_id IS NULL THEN 'none'
                           WHEN epoch_us(ts) < epoch_us(grant_ts) + ttl::BIGINT * 1000000 THEN 'valid'
                           ELSE 'expired' END AS status FROM u)"""

LEASE_CHECKS_SQL = "WITH " + _LEASES + """
SELECT audit_id, holder, grant_id, status FROM checked
"""

LEASE_STATUS_DAILY_SQL = "WITH " + _LEASES + """
SELECT holder, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(*) FILTER (WHERE status = 'expired') AS n_expired, count(*) FILTER (WHERE status = 'none') AS n_none
FROM checked GROUP BY 1, 2
"""

AUDIT_RETENTION_SQL = """
SELECT audit_id, ts, holder, operation, path FROM audit_log
WHERE ts >= TIMESTAMPTZ '2025-03-03 00:00:00+00' - INTERVAL 7 DAY
"""

SECRET_LIST_CHILDREN_SQL = """
SELECT mount, child, count(*) AS n_paths FROM (
  SELECT DISTINCT mount, path,
         CASE WHEN strpos(substr(path, 9), '/') > 0 THEN substr(substr(path, 9), 1, strpos(substr(path, 9), '/'))
              ELSE substr(path, 9) END AS child
  FROM secret_ops WHERE op = 'put' AND starts_with(path, 'tenants/'))
WHERE child <> '' GROUP BY 1, 2
"""


def orphaned_tenant_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tenant secrets whose tenant is not a live account: candidates
    for clean-up after a tenant is deleted."""
    from ..operators import accounts as AC
    from ..session import shared_root
    versions = _versions(spark, base_dir)
    shared_root(spark)
    live = AC.live(AC.replay(read_table(spark, base_dir, "account_changes")))
    return S.orphaned_tenant_secrets(versions, live)
