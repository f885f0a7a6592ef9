"""Reports over container log records.

Input is the raw ``log_records`` table: ``record_id, received_at, ts, tag,
container, stream, record``. Event time is the producer's ``ts``, or the
arrival time when the producer gave none. Every report is a single
aggregation (partial aggregation before the shuffle keeps a hot container or
tag cheap) or a per-row projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.patterns import matches_collector, matches_forwarder
from ..functions.timecols import event_time, utc_day, utc_hour

DEFAULT_PREFIX = "logs"


def index_name(prefix: str, day_col) -> F.Column:
    """Daily index name ``<prefix>-yyyyMMdd`` for a date column."""
    return F.concat(F.lit(f"{prefix}-"), F.date_format(day_col, "yyyyMMdd"))


def with_parsed(logs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed record) and ``is_obj`` (one valid JSON object)."""
    parsed = logs.withColumn("doc", J.parse(F.col("record")))
    return parsed.withColumn("is_obj", J.is_object(F.col("record"), F.col("doc")))


def daily_log_volume(logs: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records per daily index and tag, with first and last event time."""
    return (
        logs.select(F.col("tag"), event_time().alias("event_ts"))
        .groupBy(utc_day(F.col("event_ts")).alias("day"), "tag")
        .agg(F.count(F.lit(1)).alias("n_records"),
             F.min("event_ts").alias("first_ts"),
             F.max("event_ts").alias("last_ts"))
        .select(index_name(prefix, F.col("day")).alias("index_name"), "tag",
                "n_records", "first_ts", "last_ts")
    )


# Patterns the report checks: the forwarder's engine route, and the
# collector's engine routes and catch-all route.
TAG_CHECKS = (
    ("fwd_engine", "forwarder", "engine.*"),
    ("col_engine", "collector", "engine.*"),
    ("col_engine_any", "collector", "engine.**"),
    ("col_all", "collector", "*.**"),
)


def match_tags(logs: DataFrame, checks=TAG_CHECKS) -> DataFrame:
    """Record count per distinct tag and whether each router pattern selects it."""
    counts = logs.groupBy("tag").agg(F.count(F.lit(1)).alias("n_records"))
    flags = []
    for name, dialect, pattern in checks:
        match = matches_forwarder if dialect == "forwarder" else matches_collector
        flags.append(match(F.col("tag"), pattern).alias(name))
    return counts.select("tag", "n_records", *flags)


def filter_tags(logs: DataFrame, pattern: str, dialect: str = "collector") -> DataFrame:
    """Records whose tag the pattern selects in the given router dialect."""
    match = matches_forwarder if dialect == "forwarder" else matches_collector
    return logs.filter(match(F.col("tag"), pattern))


def parse_records(logs: DataFrame) -> DataFrame:
    """Typed common fields of every record, with a corrupt flag."""
    parsed = with_parsed(logs)
    doc = F.when(F.col("is_obj"), F.col("doc"))
    return parsed.select(
        "record_id",
        event_time().alias("event_ts"),
        "tag",
        "container",
        (~F.col("is_obj")).alias("corrupt"),
        *[J.string_at(doc, f"$.{name}").alias(name)
          for name in ("level", "msg", "tenant", "instance", "state", "server")],
        J.string_at(doc, "$.ctx.request_id").alias("request_id"),
    )


def late_record_report(logs: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per event day and tag: records arriving over ``late_after_s`` late."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        logs.filter(F.col("ts").isNotNull())
        .select(utc_day(F.col("ts")).alias("log_date"), "tag", delay_us.alias("delay_us"))
        .groupBy("log_date", "tag")
        .agg(F.count_if(F.col("delay_us") > late_after_s * 1_000_000).alias("n_late"),
             F.count(F.lit(1)).alias("n_records"),
             F.max("delay_us").alias("max_delay_us"))
        .filter(F.col("n_late") > 0)
        .select("log_date", "tag", "n_late", "n_records",
                F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))
    )


def error_rate_by_container(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Hourly share of records at ``level`` per container (NULL is a group)."""
    parsed = with_parsed(logs.select("container", "ts", "received_at", "record"))
    is_error = F.col("is_obj") & F.coalesce(J.string_at(F.col("doc"), "$.level") == level, F.lit(False))
    return (
        parsed.select("container", utc_hour(event_time()).alias("hour"), is_error.alias("is_error"))
        .groupBy("container", "hour")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("is_error").alias("n_error"))
        .withColumn("error_share", F.col("n_error") / F.col("n_records"))
    )


def approx_distinct_records(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record ids per event day and tag (HyperLogLog++)."""
    return (
        logs.select(utc_day(event_time()).alias("log_date"), "tag", "record_id")
        .groupBy("log_date", "tag")
        .agg(F.approx_count_distinct("record_id", rsd).alias("est_records"))
    )


def discover_fields(logs: DataFrame, max_depth: int = 2, arrays: bool = False) -> DataFrame:
    """Per tag, JSON field paths with the types seen and null counts.

    Paths go ``max_depth`` levels down, each record being parsed once. With
    ``arrays`` the elements of an array are the level below it, under its path
    and ``[]``; however many elements share a path, a record counts once for it.
    """
    parsed = with_parsed(logs.select("tag", "record"))
    as_map, as_list = "map<string,variant>", "array<variant>"

    def children(value, path=None):
        """Path and value of an object's fields and, if asked for, an array's elements."""
        fields = F.map_entries(F.coalesce(F.try_variant_get(value, "$", as_map), F.create_map().cast(as_map)))
        below = F.transform(fields, lambda c: F.struct(
            (c["key"] if path is None else F.concat_ws(".", path, c["key"])).alias("path"), c["value"].alias("value")))
        if path is None or not arrays:
            return below
        elements = F.coalesce(F.try_variant_get(value, "$", as_list), F.array().cast(as_list))
        return F.concat(below, F.transform(elements, lambda x: F.struct(F.concat(path, F.lit("[]")).alias("path"), x.alias("value"))))

    def down_from(e, depth):
        own = F.array(F.struct(e["path"].alias("path"), F.schema_of_variant(e["value"]).alias("schema")))
        if depth == 1:
            return own
        return F.concat(own, F.flatten(F.transform(children(e["value"], e["path"]), lambda c: down_from(c, depth - 1))))

    top = children(F.when(F.col("is_obj"), F.col("doc")))
    found = F.flatten(F.transform(top, lambda e: down_from(e, max_depth)))
    if arrays:
        found = F.transform(found, lambda e: F.struct(e["path"].alias("path"), J.kind_of_schema(e["schema"]).alias("type")))
        per_record = parsed.select("tag", F.array_sort(F.array_distinct(found)).alias("_all")).select("tag", F.explode_outer(
            F.transform("_all", lambda e, i: F.struct(
                e["path"].alias("path"), e["type"].alias("type"),
                ((i == 0) | (F.get("_all", i - 1)["path"] != e["path"])).alias("first")))).alias("_e"))
        typed = per_record.select("tag", "_e.*")
    else:
        # The outer form: Spark would add a filter to the plain one that parses every record again.
        typed = parsed.select("tag", F.explode_outer(found).alias("_e")).select(
            "tag", "_e.path", J.kind_of_schema(F.col("_e.schema")).alias("type"), F.lit(True).alias("first"))
    return (
        typed.filter(F.col("path").isNotNull()).groupBy("tag", "path")
        .agg(F.array_sort(F.collect_set("type")).alias("types"),
             F.count_if("first").alias("n_records"),
             F.count_if(F.col("type") == "null").alias("n_null"))
    )


def tenant_log_usage(logs: DataFrame) -> DataFrame:
    """Daily records and UTF-8 bytes per tenant named in the records."""
    parsed = with_parsed(logs.select("ts", "received_at", "record"))
    tenant = F.when(F.col("is_obj"), J.string_at(F.col("doc"), "$.tenant"))
    return (
        parsed.select(tenant.alias("tenant"), utc_day(event_time()).alias("log_date"),
                      F.octet_length("record").alias("n_bytes"))
        .filter(F.col("tenant").isNotNull())
        .groupBy("tenant", "log_date")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n_bytes").cast("bigint").alias("n_bytes"))
    )


def one_per_record_id(logs: DataFrame) -> DataFrame:
    """Keep one copy per ``record_id``: the earliest arrival, then the smallest
    ``ts`` (NULL last), tag and record. Copies of a redelivered record share
    an id, so this is a shuffle on ``record_id``, which spreads evenly."""
    order = F.struct(
        F.col("received_at"),
        F.col("ts").isNull(),
        F.col("ts"),
        F.col("tag"),
        F.col("record").cast("binary"),
    )
    cols = [c for c in logs.columns if c != "record_id"]
    return (
        logs.groupBy("record_id")
        .agg(F.min_by(F.struct(*cols), order).alias("_row"))
        .select("record_id", "_row.*")
    )


def error_text(record: F.Column, is_obj: F.Column, doc: F.Column) -> F.Column:
    """What an error record says: the message of a JSON record at level ERROR,
    or the first line of a record that is not a JSON object; else NULL."""
    message = F.when(J.string_at(doc, "$.level") == "ERROR", J.string_at(doc, "$.msg"))
    return F.when(is_obj, message).otherwise(F.substring_index(record, "\n", 1))


def error_signatures(logs: DataFrame) -> DataFrame:
    """Errors grouped by their text with every run of ASCII letters and digits
    that holds a digit written as ``#``: redelivered records count once."""
    parsed = with_parsed(logs.select("record_id", "container", "ts", "received_at", "record"))
    text = error_text(F.col("record"), F.col("is_obj"), F.col("doc"))
    # A match starts only where a run does, so long runs cost linear time.
    run = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
    errors = parsed.select(F.regexp_replace(text, run, "#").alias("signature"), "record_id", "container",
                           event_time().alias("event_ts")).filter(F.col("signature").isNotNull())
    return errors.groupBy("signature").agg(
        F.countDistinct("record_id").alias("n_records"), F.countDistinct("container").alias("n_containers"),
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"))


def json_events(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """``event_ts`` and ``tenant`` of each distinct JSON record, and whether it is at ``level``."""
    parsed = with_parsed(one_per_record_id(logs.select("record_id", "received_at", "ts", "tag", "record")))
    return parsed.filter("is_obj").select(
        event_time().alias("event_ts"), J.string_at(F.col("doc"), "$.tenant").alias("tenant"),
        F.coalesce(J.string_at(F.col("doc"), "$.level") == level, F.lit(False)).alias("is_error"))
