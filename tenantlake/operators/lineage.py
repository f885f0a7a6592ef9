"""Cutting a plan's lineage in iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..session import run_dir


def cut(df: DataFrame) -> DataFrame:
    """``df``'s rows written to the session's checkpoint folder, as a
    DataFrame whose plan starts there.

    A reliable checkpoint runs one job to compute the rows and another to
    write them; without a cache the second job computes them again. The rows
    are cached (spilling to disk) for the two jobs and released afterwards.
    The written copy survives the loss of executors; the cache is only a
    shortcut between the two jobs.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Unlike ``cut``, later jobs read only the columns and row groups they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
