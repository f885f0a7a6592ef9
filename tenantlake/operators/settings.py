"""Deployment settings reported per stack: rule audits, masking for export,
engine versions, and peer references between stacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

# Parameter rules by setting name: default, allowed values, whole-value
# pattern, minimum and maximum length. None means no such rule.
SETTING_RULES = {
    "nodes": {"default": "3", "allowed": ["3", "5", "7"]},
    "keys": {"default": "5", "pattern": "^([1-9]|[1-8][0-9]|9[0-9])$"},
    "role": {"min_len": 3},
    "domain": {"max_len": 128},
}

# Setting names whose values are secret.
SENSITIVE_SETTINGS = ["password"]
MASK = "****"


def _whole(pattern: str) -> str:
    """Anchor a rule pattern at the very end of the text (``$`` would also
    accept a trailing line break)."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return f"^(?:{body})\\z"


def settings_audit(params: DataFrame, rules=SETTING_RULES) -> DataFrame:
    """Every setting that has rules, with the value in force and the rules it breaks."""
    name, value = F.col("name"), F.col("value")
    default = F.lit(None).cast("string")
    for setting, rule in rules.items():
        if rule.get("default") is not None:
            default = F.when(name == setting, F.lit(rule["default"])).otherwise(default)
    used = F.coalesce(value, default)
    checks = []
    for setting, rule in rules.items():
        is_it = (name == setting) & used.isNotNull()
        if rule.get("allowed") is not None:
            checks.append(F.when(is_it & ~used.isin(*rule["allowed"]), F.lit("not_allowed")))
        if rule.get("pattern") is not None:
            checks.append(F.when(is_it & ~used.rlike(_whole(rule["pattern"])), F.lit("pattern")))
        if rule.get("min_len") is not None:
            checks.append(F.when(is_it & (F.length(used) < rule["min_len"]), F.lit("too_short")))
        if rule.get("max_len") is not None:
            checks.append(F.when(is_it & (F.length(used) > rule["max_len"]), F.lit("too_long")))
    violations = F.array_sort(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")
    return params.filter(name.isin(*rules.keys())).select(
        "param_id", "stack_name", "name", used.alias("value_used"), violations.alias("violations"))


def masked_settings(params: DataFrame, sensitive=SENSITIVE_SETTINGS, mask: str = MASK) -> DataFrame:
    """All settings, with the values of sensitive ones replaced by ``mask``."""
    hide = F.col("name").isin(*sensitive) & F.col("value").isNotNull()
    return params.select("param_id", "stack_name", "name",
                         F.when(hide, F.lit(mask)).otherwise(F.col("value")).alias("value_out"),
                         "updated_at")


def numeric_version_key(version: Column) -> Column:
    """Sort key comparing dotted versions part by part as integers, a missing
    part lower than any present one; NULL when a part is not all digits.

    Each part is compared as (digits without leading zeros: length, text),
    which orders integers of any size without overflow.
    """
    parts = F.split(version, r"\.", -1)
    key = F.transform(parts, lambda p: F.struct(
        F.length(F.ltrim(p, F.lit("0"))).alias("n"), F.ltrim(p, F.lit("0")).alias("digits")))
    all_digits = F.forall(parts, lambda p: p.rlike(r"^[0-9]+\z"))
    return F.when(all_digits, key)


def latest_release(params: DataFrame, setting: str = "engine_version") -> DataFrame:
    """Per stack kind: greatest version in text order and in numeric order."""
    versions = params.filter((F.col("name") == setting) & F.col("value").isNotNull()).select(
        "stack_kind", "value", numeric_version_key(F.col("value")).alias("key"))
    return versions.groupBy("stack_kind").agg(
        F.max("value").alias("latest_text"),
        F.max_by("value", F.when(F.col("key").isNotNull(), F.struct("key", "value"))).alias("latest_numeric"),
        F.count_distinct("value").alias("n_versions"),
    )


def peer_references(params: DataFrame, setting: str = "peer_stack") -> DataFrame:
    """(stack_name, peer) rows: non-empty peer references."""
    return params.filter(
        (F.col("name") == setting) & F.col("value").isNotNull() & (F.col("value") != "")
    ).select("stack_name", F.col("value").alias("peer"))


def missing_peer_stacks(params: DataFrame) -> DataFrame:
    """Peer names no stack reports, with how many stacks reference each."""
    wanted = peer_references(params).groupBy(F.col("peer").alias("name")).agg(
        F.count_distinct("stack_name").alias("n_referrers"))
    existing = params.select(F.col("stack_name").alias("name")).distinct()
    return wanted.join(existing, "name", "left_anti")


def resolve_stack_refs(params: DataFrame, start_kind: str = "network", max_moves: int = 3) -> DataFrame:
    """Follow each ``start_kind`` stack's peer reference up to ``max_moves``
    steps; report how far it got and the first missing or ambiguous step."""
    peers = peer_references(params).groupBy("stack_name").agg(
        F.count_distinct("peer").alias("n_peers"), F.min("peer").alias("peer"))
    existing = params.select(F.col("stack_name").alias("peer")).distinct().withColumn("exists", F.lit(True))
    step = peers.join(existing, "peer", "left").select(
        F.col("stack_name").alias("at"), "n_peers", "peer", F.coalesce("exists", F.lit(False)).alias("exists"))
    state = params.filter(F.col("stack_kind") == start_kind).select("stack_name").distinct().select(
        "stack_name", F.lit(0).alias("depth"), F.col("stack_name").alias("at"),
        F.lit(None).cast("string").alias("status"))
    for _ in range(max_moves):
        joined = state.join(step, "at", "left")
        open_ = F.col("status").isNull()
        new_status = (
            F.when(~open_, F.col("status"))
            .when(F.col("n_peers").isNull(), F.lit("ok"))
            .when(F.col("n_peers") > 1, F.lit("ambiguous"))
            .when(~F.col("exists"), F.lit("missing"))
        )
        moves = open_ & new_status.isNull()
        state = joined.select(
            "stack_name",
            F.when(moves, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moves, F.col("peer")).otherwise(F.col("at")).alias("at"),
            new_status.alias("status"),
        )
    status = F.coalesce(F.col("status"), F.lit("ok"))
    failed = F.when(status.isin("missing", "ambiguous"), F.col("depth") + 1)
    return state.select("stack_name", F.col("depth").cast("int").alias("depth"),
                        F.col("at").alias("last_stack"), status.alias("status"),
                        failed.cast("int").alias("failed_step"))


def peering_groups(params: DataFrame) -> DataFrame:
    """Connected groups of stacks linked by peer references in either direction,
    each named after its least stack, with their sizes. Chains may be of any
    length."""
    refs = peer_references(params).select("stack_name", "peer")
    nodes = params.select("stack_name").union(refs.select("peer")).where("stack_name is not null").distinct()
    groups = connected_components(refs, "stack_name", "peer")
    labels = nodes.join(groups, nodes["stack_name"] == groups["node"], "left").select(
        "stack_name", F.coalesce("component", "stack_name").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("stack_name", "component", "size")
