"""Stream sources: tagged log lines and tenant message streams.

Tenants register message streams of three kinds: a broker topic or a stream of
one of two hosted services. Records of the hosted services are brought to one
shape, so that what follows does not depend on the kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_day
from .tables import SCHEMAS

BROKER_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]

_LINE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def unescaped(text: Column) -> Column:
    r"""``text`` with ``\\``, ``\t``, ``\n`` and ``\r`` turned back into the
    characters they stand for. Escaped text holds no tab, so a tab can stand
    for the backslash until the other escapes are replaced."""
    for escape, char in ((r"\\", "\t"), (r"\n", "\n"), (r"\r", "\r"), (r"\t", "\\")):
        text = F.replace(text, F.lit(escape), F.lit(char))
    return F.translate(text, "\t\\", "\\\t")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Lines ``time TAB tag TAB record`` in column ``value`` as ``(event_ts,
    tag, record, tagged, log_date)``. Any other line is a record of its own,
    with neither time nor tag, as a crashing process prints it."""
    parts = F.split("value", "\t")
    time = F.when((F.size(parts) == 3) & F.get(parts, 0).rlike(_LINE_TIME), F.try_to_timestamp(F.get(parts, 0)))
    rows = lines.select("value", parts.alias("_parts"), time.alias("event_ts"))
    tagged = F.col("event_ts").isNotNull()
    return rows.select(
        "event_ts",
        F.when(tagged, unescaped(F.get("_parts", 1))).alias("tag"),
        F.when(tagged, unescaped(F.get("_parts", 2)))
        .when(F.contains("value", F.lit("\t")), F.col("value"))
        .otherwise(unescaped(F.col("value"))).alias("record"),
        tagged.alias("tagged"), utc_day(F.col("event_ts")).alias("log_date"),
    )


def read_log_lines(spark: SparkSession, path: str, streaming: bool = True) -> DataFrame:
    """Tagged log lines of the text files in folder ``path``. Only a line feed ends a line."""
    reader = spark.readStream if streaming else spark.read
    return parse_log_lines(reader.option("lineSep", "\n").text(path))


def read_topic(spark: SparkSession, source: dict, streaming: bool = True) -> DataFrame:
    """Open a broker topic: ``{"kind": "kafka", "options": {...}}``, or files with
    the broker's columns, ``{"kind": "files", "path": folder}``, for replays."""
    reader = spark.readStream if streaming else spark.read
    if source["kind"] == "files":
        return reader.schema(SCHEMAS["topic_messages"]).parquet(source["path"]).select(*BROKER_COLUMNS)
    if source["kind"] == "kafka":
        return reader.format("kafka").options(**source["options"]).load().select(
            "key", "value", "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"))
    raise ValueError(f"unknown source kind {source['kind']!r}; expected 'kafka' or 'files'")


def shard_messages(records: DataFrame) -> DataFrame:
    """Records of the sharded stream service in the common shape. Sequence
    numbers have more digits than any number type, so they stay text."""
    return records.select(
        F.lit("amazon kinesis").alias("service"), "stream", F.col("shard_id").alias("shard"), "sequence_number",
        "arrival_id", F.col("partition_key").alias("tenant"), F.col("data").alias("value"),
        F.col("approximate_arrival_timestamp").alias("timestamp"))


def hub_messages(events: DataFrame) -> DataFrame:
    """Events of the hub service in the common shape."""
    return events.select(
        F.lit("azure event hub").alias("service"), F.col("hub").alias("stream"), F.col("partition").alias("shard"),
        F.col("sequence_number").cast("string").alias("sequence_number"), "arrival_id",
        F.col("partition_key").alias("tenant"), F.col("body").alias("value"), F.col("enqueued_time").alias("timestamp"))
