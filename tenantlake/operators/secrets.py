"""Versioned secrets rebuilt from the secret store's write log.

Per ``(mount, path)``, operations apply in ``op_id`` order:

* put -- a new version with the given fields;
* patch -- a new version: the current fields with the patch's set, a NULL
  value removing its field; rejected when the current version is missing,
  deleted or destroyed;
* delete -- marks the current (highest) version deleted;
* destroy -- marks the listed existing versions destroyed, erasing their data;
* undelete -- clears ``deleted`` on the listed existing versions.

Whether a patch is accepted depends on earlier operations of its path, but
only since the last put: a put starts a fresh current version. Each path's
log is therefore cut into segments at its puts, and segments are folded in
parallel (operations before a path's first put change nothing). The one number
that a segment needs from outside, the version its put creates, is found by
``version_numbers``.

Within a segment, operations sorted by ``op_id`` stream through pandas
(Arrow batches) keeping O(1) state. The fold emits one row per new version and
one row per flag change (delete, undelete, destroy) resolved to a version
number; the final flags of every version are an ordinary Spark aggregation over
the flag changes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import ts_literal
from .lineage import stored
from .sequences import ordered_scan
from .version_numbers import first_versions

FOLD_SCHEMA = (
    "kind string, mount string, path string, seg long, version long, op_id long, ts timestamp, made_json string"
)


def _fields(text) -> dict:
    return json.loads(text) if isinstance(text, str) else {}


def _fold_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key = None
    count = 0
    deleted = destroyed = False
    fields: dict = {}
    for pdf in batches:
        ts_dtype = pdf["ts"].dtype
        out = {c: [] for c in ("kind", "mount", "path", "seg", "version", "op_id", "ts", "made_json")}

        def emit(kind, version, op_id, ts, made=None):
            out["kind"].append(kind)
            out["mount"].append(key[0])
            out["path"].append(key[1])
            out["seg"].append(key[2])
            out["version"].append(version)
            out["op_id"].append(op_id)
            out["ts"].append(ts)
            out["made_json"].append(made)

        names = ("mount", "path", "seg", "first", "op_id", "ts", "op", "data_json", "versions")
        for mount, path, seg, first, op_id, ts, op, data_json, targets in zip(*[pdf[c].tolist() for c in names]):
            if key != (mount, path, seg):
                key, count = (mount, path, seg), 0
                deleted = destroyed = False
                fields = {}
            if op == "put":
                count, fields = int(first), _fields(data_json)
                emit("put", count, op_id, ts, json.dumps(fields, sort_keys=True))
            elif op == "patch":
                if deleted or destroyed:
                    continue
                merged = dict(fields)
                for name, value in _fields(data_json).items():
                    if value is None:
                        merged.pop(name, None)
                    else:
                        merged[name] = value
                count, fields = count + 1, merged
                emit("patch", count, op_id, ts, json.dumps(fields, sort_keys=True))
            elif op == "delete":
                deleted = True
                emit("delete", count, op_id, ts)
            elif op in ("destroy", "undelete"):
                for number in [] if targets is None else list(targets):
                    if number is None or pd.isna(number) or not 1 <= int(number) <= count:
                        continue
                    number = int(number)
                    emit(op, number, op_id, ts)
                    if number == count:
                        if op == "destroy":
                            destroyed = True
                        else:
                            deleted = False
        frame = pd.DataFrame(out)
        frame["seg"] = frame["seg"].astype("int64")
        frame["version"] = frame["version"].astype("int64")
        frame["op_id"] = pd.array(out["op_id"], dtype="Int64")
        frame["ts"] = pd.Series(out["ts"], dtype=ts_dtype)
        yield frame


def _segments(ops: DataFrame) -> DataFrame:
    """Operations from each path's first put on, with their segment number
    (the puts so far) and the patches so far."""
    slim = ops.select(
        "mount", "path", "op_id", "ts", "op",
        F.when(F.col("data").isNotNull(), F.to_json("data")).alias("data_json"), "versions",
    )
    seg = ordered_scan(slim, ["mount", "path"], ["op_id"], sums={"seg": F.col("op") == "put", "patched": F.col("op") == "patch"})
    return seg.filter(F.col("seg") > 0)


def fold_versions(ops: DataFrame) -> DataFrame:
    """The fold's rows: versions and flag changes."""
    segments = _segments(ops)
    keys = ["mount", "path", "seg"]
    return stored(segments.join(first_versions(segments), keys).repartition(*keys).sortWithinPartitions(
        *keys, "op_id").mapInPandas(_fold_segments, FOLD_SCHEMA), "secret-versions")


def version_history(ops: DataFrame) -> DataFrame:
    """Every version of every path, with final ``deleted`` and ``destroyed``
    flags, ``data`` (NULL once destroyed) and ``made_data`` (the fields the
    version was written with)."""
    folded = fold_versions(ops)
    made = F.from_json("made_json", "map<string,string>")
    versions = folded.filter(F.col("kind").isin("put", "patch")).select(
        "mount", "path", F.col("version").cast("int").alias("version"), F.col("ts").alias("created_ts"),
        F.col("op_id").alias("created_op_id"), F.col("kind").alias("created_by"), made.alias("made_data"))
    flag_change = F.col("kind").isin("delete", "undelete")
    flags = (
        folded.filter(F.col("kind").isin("delete", "undelete", "destroy"))
        .groupBy("mount", "path", F.col("version").cast("int").alias("version"))
        .agg(F.max_by(F.col("kind") == "delete", F.when(flag_change, F.col("op_id"))).alias("deleted"),
             F.max(F.col("kind") == "destroy").alias("destroyed"))
    )
    joined = versions.join(flags, ["mount", "path", "version"], "left")
    deleted = F.coalesce(F.col("deleted"), F.lit(False))
    destroyed = F.coalesce(F.col("destroyed"), F.lit(False))
    return joined.select(
        "mount", "path", "version", "created_ts", "created_op_id", "created_by",
        deleted.alias("deleted"), destroyed.alias("destroyed"),
        F.when(~destroyed, F.col("made_data")).alias("data"), "made_data",
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Each path's highest version (readable or not)."""
    latest = versions.groupBy("mount", "path").agg(
        F.max_by(F.struct(*[c for c in versions.columns if c not in ("mount", "path")]), "version").alias("v"))
    return latest.select("mount", "path", "v.*")


def readable(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("deleted") & ~F.col("destroyed"))


def read_current(versions: DataFrame) -> DataFrame:
    """Each path's newest version when it is readable; no fallback."""
    return readable(current_versions(versions)).select("mount", "path", "version", "data")


def read_version(versions: DataFrame, version: int) -> DataFrame:
    """Version ``version`` of every path where it is readable."""
    return readable(versions.filter(F.col("version") == version)).select(
        "mount", "path", "version", "created_ts", "data")


def patch_results(ops: DataFrame, versions: DataFrame) -> DataFrame:
    """Every patch: accepted or not, and the version and fields it made."""
    made = versions.filter(F.col("created_by") == "patch").select(
        F.col("created_op_id").alias("op_id"), "version", F.col("made_data").alias("data"))
    patches = ops.filter(F.col("op") == "patch").select("op_id", "mount", "path")
    return patches.join(made, "op_id", "left").select(
        "op_id", "mount", "path", F.col("version").isNotNull().alias("accepted"), "version", "data")


def metadata(versions: DataFrame) -> DataFrame:
    """Per path: current version, write times and deleted or destroyed counts."""
    return versions.groupBy("mount", "path").agg(
        F.max("version").alias("current_version"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
        F.count_if(F.col("deleted") & ~F.col("destroyed")).cast("int").alias("n_deleted"),
        F.count_if("destroyed").cast("int").alias("n_destroyed"),
    )


def list_children(ops: DataFrame, prefix: str) -> DataFrame:
    """Keys and folders (ending in '/') directly under ``prefix``, per mount."""
    paths = ops.filter((F.col("op") == "put") & F.col("path").startswith(prefix)).select("mount", "path").distinct()
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    slash = F.instr(rest, "/")
    child = F.when(slash > 0, F.substring(rest, 1, slash)).otherwise(rest)
    return (
        paths.select("mount", "path", child.alias("child"))
        .filter(F.col("child") != "")
        .groupBy("mount", "child")
        .agg(F.count(F.lit(1)).alias("n_paths"))
    )


def stale_secrets(versions: DataFrame, as_of: str, limit_days: int = 14) -> DataFrame:
    """Readable current versions written before ``as_of - limit_days``."""
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {int(limit_days)} DAYS")
    current = readable(current_versions(versions))
    return current.filter(F.col("created_ts") < cutoff).select(
        "mount", "path", "version", "created_ts",
        F.floor((F.unix_micros(ts_literal(as_of)) - F.unix_micros("created_ts")) / F.lit(86_400_000_000)).cast("int").alias("age_days"),
    )


def orphaned_tenant_secrets(versions: DataFrame, live_accounts: DataFrame, prefix: str = "tenants/") -> DataFrame:
    """Readable current secrets kept for a tenant (``<prefix><schema name>/...``)
    whose tenant is not a live account. The live names are deduplicated
    before the join, so it cannot repeat a secret."""
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    tenant = F.when(F.col("path").startswith(prefix) & (F.instr(rest, "/") > 1),
                    F.substring_index(rest, "/", 1))
    current = readable(current_versions(versions)).select(
        "mount", "path", tenant.alias("tenant"), "version", "created_ts").filter(F.col("tenant").isNotNull())
    names = live_accounts.select(F.col("schema_name").alias("tenant")).distinct()
    return current.join(names, "tenant", "left_anti").select("mount", "path", "tenant", "version", "created_ts")
