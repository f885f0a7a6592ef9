"""Jobs over reported stack settings and administrator sign-ins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import admins as AD
from ..operators import settings as ST
from ..session import configure, run_dir, shared_root
from ..sources.stores import write_partitioned
from ..sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def settings_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings checked against the parameter rules."""
    return ST.settings_audit(_table(spark, base_dir, "stack_params"))


def masked_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings for export, sensitive values masked."""
    return ST.masked_settings(_table(spark, base_dir, "stack_params"))


def latest_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest engine version per stack kind, in text and numeric order."""
    return ST.latest_release(_table(spark, base_dir, "stack_params"))


def resolve_stack_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peer chains of network stacks, with the first failing step."""
    return ST.resolve_stack_refs(_table(spark, base_dir, "stack_params"))


def missing_peer_stacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peer names that no stack reports."""
    return ST.missing_peer_stacks(_table(spark, base_dir, "stack_params"))


def stack_peering_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected peering groups of stacks."""
    params = _table(spark, base_dir, "stack_params")
    shared_root(spark)
    return ST.peering_groups(params)


def admin_allowlist_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the administrators table from every stack's admin lists and
    stores it; returns the stored table."""
    admins = AD.allowlist(_table(spark, base_dir, "stack_params"))
    out = os.path.join(run_dir(spark, "admins"), "admins")
    admins.write.parquet(out)
    return spark.read.parquet(out)


def admin_login_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-ins split into listed and unlisted emails; unlisted ones are
    stored as a separate output."""
    emails = AD.listed_emails(_table(spark, base_dir, "stack_params"))
    checked = AD.check_logins(_table(spark, base_dir, "admin_logins"), emails)
    out = run_dir(spark, "admin_login_check")
    write_partitioned(checked.select("login_id", "email_clean", "listed"), out, ["listed"])
    stored = spark.read.schema("login_id long, email_clean string, listed boolean").parquet(out)
    return stored.select("login_id", "email_clean", "listed")


def admins_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowlisted emails per domain, sorted and space-separated."""
    return AD.admins_by_domain(AD.listed_emails(_table(spark, base_dir, "stack_params")))


def login_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Administrator sign-in sessions split at 30 minutes of quiet."""
    return AD.login_sessions(_table(spark, base_dir, "admin_logins"))


# Reference SQL (DuckDB) for the settings and admin reports, used by the tests.

SETTINGS_AUDIT_SQL = """
SELECT param_id, stack_name, name, value_used,
       list_sort(list_filter([
         CASE WHEN name = 'nodes' AND value_used NOT IN ('3', '5', '7') THEN 'not_allowed' END,
         CASE WHEN name = 'keys' AND NOT regexp_full_match(value_used, '[1-9]|[1-8][0-9]|9[0-9]') THEN 'pattern' END,
         CASE WHEN name = 'role' AND length(value_used) < 3 THEN 'too_short' END,
         CASE WHEN name = 'domain' AND length(value_used) > 128 THEN 'too_long' END], lambda x: x IS NOT NULL)) AS violations
FROM (SELECT *, coalesce(value, CASE name WHEN 'nodes' THEN '3' WHEN 'keys' THEN '5' END) AS value_used
      FROM stack_params WHERE name IN ('nodes', 'keys', 'role', 'domain'))
"""

MASKED_SETTINGS_SQL = """
SELECT param_id, stack_name, name, CASE WHEN name = 'password' AND value IS NOT NULL THEN '****' ELSE value END AS value_out,
       updated_at
FROM stack_params
"""

LATEST_RELEASE_SQL = """
SELECT stack_kind, max(value) AS latest_text,
       arg_max(value, CASE WHEN regexp_full_match(value, '[0-9]+(\\.[0-9]+)*')
                           THEN list_transform(string_split(value, '.'), lambda x: x::HUGEINT) END) AS latest_numeric,
       count(DISTINCT value) AS n_versions
FROM stack_params WHERE name = 'engine_version' AND value IS NOT NULL GROUP BY stack_kind
"""

MISSING_PEER_STACKS_SQL = """
SELECT value AS name, count(DISTINCT stack_name) AS n_referrers FROM stack_params
WHERE name = 'peer_stack' AND value IS NOT NULL AND value <> ''
  AND value NOT IN (SELECT stack_name FROM stack_params)
GROUP BY value
"""

_EMAILS = """
emails AS (SELECT stack_name, updated_at,
                  trim(regexp_replace(piece, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS email
           FROM (SELECT stack_name, updated_at, unnest(string_split(value, ',')) AS piece FROM stack_params
                 WHERE name IN ('admin_emails', 'extra_admin_emails') AND value IS NOT NULL)),
listed AS (SELECT * FROM emails WHERE email <> '')"""

ADMIN_ALLOWLIST_LOAD_SQL = "WITH " + _EMAILS + """
SELECT email, min(updated_at) AS first_listed, count(DISTINCT stack_name) AS n_stacks, false AS deleted,
       length(email) > 1024 AS too_long
FROM listed GROUP BY email
"""

ADMINS_BY_DOMAIN_SQL = "WITH " + _EMAILS + """
SELECT domain, string_agg(email, ' ' ORDER BY email COLLATE "C") AS members, count(*) AS n_members
FROM (SELECT DISTINCT email, CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1) ELSE '' END AS domain
      FROM listed)
GROUP BY domain
"""

ADMIN_LOGIN_CHECK_SQL = "WITH " + _EMAILS + """
SELECT login_id, email_clean, coalesce(email_clean IN (SELECT email FROM listed), false) AS listed
FROM (SELECT login_id, regexp_replace(email, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS email_clean
      FROM admin_logins)
"""

LOGIN_SESSIONS_SQL = """
SELECT email_clean, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_logins,
       count(*) FILTER (WHERE success = false) AS n_failed
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY email_clean ORDER BY ts, login_id ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, lag(ts) OVER (PARTITION BY email_clean ORDER BY ts, login_id) AS prev
            FROM (SELECT login_id, ts, success,
                         regexp_replace(email, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS email_clean
                  FROM admin_logins WHERE email IS NOT NULL)))
GROUP BY email_clean, session_no
"""
