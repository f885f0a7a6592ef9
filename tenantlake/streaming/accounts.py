"""The accounts table kept current from the change log as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as AC
from .runtime import batch_folder, has_batches, run_to_end, start

META_SCHEMA = "origin long, batch_id long"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, int | None]:
    """(batch id, sequence origin) of the newest table version under ``root``."""
    meta_root = os.path.join(root, "meta")
    if not has_batches(spark, meta_root):
        return None, None
    meta = spark.read.schema(META_SCHEMA).parquet(meta_root)
    if before is not None:
        meta = meta.filter(F.col("batch_id") < before)
    row = meta.orderBy(F.col("batch_id").desc()).select("batch_id", "origin").first()
    return (None, None) if row is None else (row["batch_id"], row["origin"])


def read_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(batch_folder(os.path.join(root, "tables"), batch_id))


def change_stream(stream: DataFrame, root: str, checkpoint: str, prefix: str = AC.SCHEMA_PREFIX,
                  once: bool = True):
    """Apply each micro-batch of changes (in ``change_seq`` order) to the
    previous table version and write the result as a complete new version,
    in a folder named by the batch. A replayed batch rebuilds the same
    version from the same predecessor, so restarts neither lose nor repeat
    changes.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        prev_id, origin = latest_version(spark, root, before=batch_id)
        base = read_version(spark, root, prev_id) if prev_id is not None else None
        batch = df.persist()
        try:
            if origin is None:
                origin = AC.first_insert_seq(batch)
            table = AC.replay(batch, prefix, base=base, origin=origin)
            table.write.mode("overwrite").parquet(batch_folder(os.path.join(root, "tables"), batch_id))
            spark.createDataFrame([(origin,)], "origin long").write.mode("overwrite").parquet(
                batch_folder(os.path.join(root, "meta"), batch_id))
        finally:
            batch.unpersist()

    query = start(stream.writeStream.foreachBatch(write), checkpoint, once)
    if once:
        run_to_end(query)
    return query


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete table version."""
    batch_id, _ = latest_version(spark, root)
    if batch_id is None:
        raise ValueError(f"no table version under {root}")
    return read_version(spark, root, batch_id)
