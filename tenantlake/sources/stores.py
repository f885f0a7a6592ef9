"""Writing partitioned stores with sensible files per partition value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_FILE = 2_000_000
LISTING_TASKS = 100

_COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` set to ``value`` for the enclosed actions."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE,
                      mode: str = "errorifexists") -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, in one pass.

    The rows are rebalanced by the partition columns first, so each value's
    rows meet in one shuffle partition and a small value makes one file
    rather than one per task; adaptive execution splits the partition of a
    value holding a large share of the rows over several tasks, so a hot
    value is written in parallel. Coalescing is off for the write: hash
    partitions hold disjoint values, so merging them would not save a single
    file, only serialise the per-file work of many small values into a few
    tasks. Files hold at most ``rows_per_file`` rows.
    """
    with _setting(df.sparkSession, _COALESCE, "false"):
        (df.hint("rebalance", *partition_by)
         .write.mode(mode).option("maxRecordsPerFile", rows_per_file)
         .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The store that ``write_partitioned`` made under ``path``.

    Its folders are listed by at most ``LISTING_TASKS`` tasks. Spark would start
    one for each folder, up to 10,000, which takes far longer than the listing.
    """
    with _setting(spark, _LISTING, str(LISTING_TASKS)):
        return spark.read.schema(schema).parquet(path)
