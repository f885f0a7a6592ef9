"""Stream sources, triggers and batch-folder stores shared by the jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..sources.tables import SCHEMAS, table_path


def _fs_path(spark: SparkSession, path: str):
    try:
        context = spark.sparkContext
    except Exception:
        return None, None
    hpath = context._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(context._jsc.hadoopConfiguration()), hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    if fs is None:
        return os.path.isdir(path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_batches(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds at least one ``batch_id=`` folder."""
    fs, hpath = _fs_path(spark, root)
    if fs is None:
        return os.path.isdir(root) and any(n.startswith("batch_id=") for n in os.listdir(root))
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(hpath))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                schema=None) -> DataFrame:
    """Stream table ``name`` from ``base_dir``.

    A table stored as a folder of files streams that folder, new files
    becoming new micro-batches. A table stored as one file streams
    ``base_dir`` restricted to that file's name.
    """
    schema = schema if schema is not None else SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True,
          interval: str = "1 second") -> StreamingQuery:
    """Start a query; ``once`` processes what is available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def fan_out(stream: DataFrame, sinks: Sequence[Callable[[DataFrame, int], None]], checkpoint: str,
            once: bool = True) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to every sink, reading it once.

    A sink is called with the rows and the micro-batch's number, and must replace
    what an earlier attempt of that number wrote. After a stop between two sinks
    the whole micro-batch is repeated, so no sink loses or repeats a row.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        try:
            for sink in sinks:
                sink(rows, batch_id)
        finally:
            rows.unpersist()

    query = start(stream.writeStream.foreachBatch(write), checkpoint, once)
    if once:
        run_to_end(query)
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to its own folder, replacing any earlier
    attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (optionally only those before a batch)."""
    if not has_batches(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    df = spark.read.schema(f"{schema}, batch_id long").parquet(root)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from its latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(*keys, "_r.*")
