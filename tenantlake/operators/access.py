"""Secret-store access: role policy decisions, login leases, retention.

The audit log holds logins (lease grants) and accesses. The role policy's few
path prefixes are compiled into one CASE expression; policies kept as a table, of
any size, are looked up by path prefix. The lease of each
access is found with an as-of scan per holder that stays parallel when one
holder makes a large share of all accesses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import ts_literal, utc_day
from .sequences import ordered_scan

_ALL = ["create", "update", "read", "delete", "patch", "list"]

# Role policy: path pattern (a prefix ending in '*') and its capabilities.
POLICY = [
    ("ops/data/*", ["read"]),
    ("ops/metadata/*", ["read"]),
    ("user/data/*", _ALL),
    ("user/metadata/*", _ALL),
    ("user/destroy/*", _ALL),
    ("edge/data/*", _ALL),
    ("edge/metadata/*", _ALL),
    ("edge/destroy/*", _ALL),
]

DEFAULT_TTL_S = 86400
MAX_TTL_S = 259200
LOGIN = "login"


def policy_columns(path: Column, capability: Column, policy=POLICY) -> tuple[Column, Column]:
    """(rule, allowed): the longest matching prefix pattern, and whether it
    grants ``capability``. No match denies."""
    rules = sorted(policy, key=lambda r: -len(r[0].rstrip("*")))
    rule = allowed = None
    for pattern, caps in rules:
        cond = path.startswith(pattern.rstrip("*"))
        grants = capability.isin(*caps)
        rule = F.when(cond, F.lit(pattern)) if rule is None else rule.when(cond, F.lit(pattern))
        allowed = F.when(cond, grants) if allowed is None else allowed.when(cond, grants)
    return rule, F.coalesce(allowed, F.lit(False))


def accesses(audit: DataFrame) -> DataFrame:
    """Audit rows that access a path (everything but logins)."""
    return audit.filter((F.col("operation") != LOGIN) & F.col("path").isNotNull())


def policy_decisions(audit: DataFrame, policy=POLICY) -> DataFrame:
    """Every access with the rule that matched and the verdict."""
    rule, allowed = policy_columns(F.col("path"), F.col("operation"), policy)
    return accesses(audit).select("audit_id", "holder", "operation", "path",
                                  rule.alias("rule"), allowed.alias("allowed"))


def least_privilege(audit: DataFrame, policy=POLICY) -> DataFrame:
    """The narrowest policy of each holder that still allows every access that
    ``policy`` allowed it: a pattern for each folder it used, with the operations
    used there, their number and the last time."""
    _, allowed = policy_columns(F.col("path"), F.col("operation"), policy)
    folder = F.regexp_extract("path", r"(?s)^(?:.*/)?", 0)
    return (
        accesses(audit).filter(allowed)
        .groupBy("holder", F.concat(folder, F.lit("*")).alias("pattern"))
        .agg(F.array_sort(F.collect_set("operation")).alias("capabilities"),
             F.count(F.lit(1)).alias("n_accesses"), F.max("ts").alias("last_used"))
    )


def decisions_by_table(audit: DataFrame, policies: DataFrame) -> DataFrame:
    """``policy_decisions`` under policies that are given as rows: ``pattern`` (a
    prefix ending in ``*``), ``capabilities`` and, where each holder has rules of its
    own, ``holder``.

    A path is cut to each length that some pattern has, and the cuts are joined to
    the patterns by equality. So the work grows with the number of different
    lengths, not with the number of rules, and each path is looked up once.
    """
    own = [c for c in ("holder",) if c in policies.columns]
    rules = policies.withColumn("_prefix", F.rtrim("pattern", F.lit("*")))
    # No more values than the longest pattern has characters.
    lengths = sorted(r[0] for r in rules.select(F.length("_prefix")).distinct().collect())
    used = accesses(audit)
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    paths = used.select(*own, "path").distinct().withColumn("_length", F.explode(cuts))
    found = paths.withColumn("_prefix", F.expr("substring(path, 1, _length)")).join(rules, [*own, "_prefix"]).groupBy(
        *own, "path").agg(F.max_by(F.struct("pattern", "capabilities"), "_length").alias("_rule"))
    return used.join(found, [*own, "path"], "left").select(
        "audit_id", "holder", "operation", "path", F.col("_rule.pattern").alias("rule"),
        F.coalesce(F.array_contains("_rule.capabilities", F.col("operation")), F.lit(False)).alias("allowed"))


def access_summary(audit: DataFrame, policy=POLICY) -> DataFrame:
    """Daily allowed and denied accesses per holder and mount."""
    _, allowed = policy_columns(F.col("path"), F.col("operation"), policy)
    return (
        accesses(audit)
        .select("holder", F.substring_index("path", "/", 1).alias("mount"),
                utc_day(F.col("ts")).alias("day"), allowed.alias("allowed"))
        .groupBy("holder", "mount", "day")
        .agg(F.count_if("allowed").alias("n_allowed"), F.count_if(~F.col("allowed")).alias("n_denied"))
    )


def denied_accesses(audit: DataFrame, policy=POLICY) -> DataFrame:
    """Accesses the policy denies, with the rule that matched, if any."""
    rule, allowed = policy_columns(F.col("path"), F.col("operation"), policy)
    return (
        accesses(audit)
        .select("audit_id", "ts", "holder", "operation", "path", rule.alias("rule"), allowed.alias("_ok"))
        .filter(~F.col("_ok")).drop("_ok")
    )


def lease_checks(audit: DataFrame, default_ttl_s: int = DEFAULT_TTL_S, max_ttl_s: int = MAX_TTL_S) -> DataFrame:
    """Match every use to its holder's latest grant at or before it.

    Grants and uses are merged into one sequence per holder, grants first on
    equal times, and the last grant is carried forward. A lease covers
    ``[grant, grant + least(coalesce(ttl, default), max))``.
    """
    events = audit.select(
        "audit_id", "ts", "holder", "ttl_s",
        F.when(F.col("operation") == LOGIN, F.lit(0)).otherwise(F.lit(1)).alias("_use"),
    )
    grant = F.when(F.col("_use") == 0, F.struct(
        F.col("audit_id").alias("id"), F.col("ts").alias("ts"), F.col("ttl_s").alias("ttl_s")))
    scanned = ordered_scan(events, ["holder"], ["ts", "_use", "audit_id"], lasts={"grant": grant})
    ttl = F.least(F.coalesce(F.col("grant.ttl_s").cast("bigint"), F.lit(default_ttl_s)), F.lit(max_ttl_s))
    lease_end_us = F.unix_micros("grant.ts") + ttl * 1_000_000
    status = (
        F.when(F.col("grant").isNull(), F.lit("none"))
        .when(F.unix_micros("ts") < lease_end_us, F.lit("valid"))
        .otherwise(F.lit("expired"))
    )
    return (
        scanned.filter(F.col("_use") == 1)
        .select("audit_id", "holder", "ts", F.col("grant.id").alias("grant_id"), status.alias("status"))
    )


def lease_status_daily(checks: DataFrame) -> DataFrame:
    """Uses per holder and day by lease status."""
    return (
        checks.groupBy("holder", utc_day(F.col("ts")).alias("day"))
        .agg(F.count_if(F.col("status") == "valid").alias("n_valid"),
             F.count_if(F.col("status") == "expired").alias("n_expired"),
             F.count_if(F.col("status") == "none").alias("n_none"))
    )


def retention_filter(df: DataFrame, as_of: str, days: int = 7, ts_col: str = "ts") -> DataFrame:
    """Rows with ``ts >= as_of - days``; later rows are kept too."""
    start = ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.filter(F.col(ts_col) >= start)
