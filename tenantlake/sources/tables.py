"""Typed readers for the platform's raw tables.

Every table is read with its declared schema, so no footer inference runs and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "log_records": _schema(
        ("record_id", _L), ("received_at", _TS), ("ts", _TS), ("tag", _S),
        ("container", _S), ("stream", _S), ("record", _S)),
    "account_changes": _schema(
        ("change_seq", _L), ("ts", _TS), ("op", _S), ("account_id", _S), ("name", _S),
        ("country", _S), ("state", _S), ("city", _S), ("schema_name", _S), ("schema_id", _L),
        ("created_at", _TS), ("deleted", _B), ("deleted_at", _TS), ("details", _S),
        ("set_columns", T.ArrayType(_S))),
    "admin_logins": _schema(
        ("login_id", _L), ("ts", _TS), ("email", _S), ("provider", _S),
        ("client_ip", _S), ("success", _B)),
    "stack_params": _schema(
        ("param_id", _L), ("stack_name", _S), ("stack_kind", _S), ("name", _S),
        ("value", _S), ("updated_at", _TS)),
    "secret_ops": _schema(
        ("op_id", _L), ("ts", _TS), ("mount", _S), ("path", _S), ("op", _S),
        ("data", T.MapType(_S, _S)), ("versions", T.ArrayType(_I))),
    "audit_log": _schema(
        ("audit_id", _L), ("ts", _TS), ("holder", _S), ("operation", _S),
        ("path", _S), ("ttl_s", _I)),
    "probes": _schema(
        ("probe_id", _L), ("ts", _TS), ("target", _S), ("profile", _S),
        ("code", _I), ("latency_ms", _I)),
    "flows": _schema(
        ("flow_id", _L), ("ts", _TS), ("route_table", _S), ("group_id", _S),
        ("source_group", _S), ("src_ip", _S), ("dst_ip", _S), ("protocol", _S),
        ("port", _I), ("bytes", _L)),
    "proxy_requests": _schema(
        ("request_id", _L), ("ts", _TS), ("method", _S), ("uri", _S), ("status", _I),
        ("bytes_sent", _L), ("latency_ms", _I), ("client_ip", _S)),
    "topic_messages": _schema(
        ("topic", _S), ("partition", _I), ("offset", _L), ("key", T.BinaryType()),
        ("value", T.BinaryType()), ("timestamp", _TS), ("timestamp_type", _I)),
    "schema_registry": _schema(
        ("schema_id", _I), ("subject", _S), ("version", _I), ("definition", _S)),
    "shard_records": _schema(
        ("arrival_id", _L), ("stream", _S), ("shard_id", _S), ("sequence_number", _S),
        ("partition_key", _S), ("data", T.BinaryType()), ("approximate_arrival_timestamp", _TS)),
    "hub_events": _schema(
        ("arrival_id", _L), ("hub", _S), ("partition", _S), ("offset", _S), ("sequence_number", _L),
        ("partition_key", _S), ("body", T.BinaryType()), ("properties", T.MapType(_S, _S)),
        ("enqueued_time", _TS)),
    "accounts_dump": _schema(
        ("row_id", _L), ("id", _S), ("name", _S), ("created_at", _S), ("updated_at", _S), ("deleted_at", _S),
        ("deleted", _S), ("country", _S), ("state", _S), ("city", _S), ("schema_id", _S), ("schema_name", _S),
        ("details", _S)),
    "admins_dump": _schema(
        ("row_id", _L), ("email", _S), ("created_at", _S), ("updated_at", _S), ("deleted_at", _S),
        ("deleted", _S)),
}
# The same columns, with values in the registry's wire format.
SCHEMAS["framed_messages"] = SCHEMAS["topic_messages"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
