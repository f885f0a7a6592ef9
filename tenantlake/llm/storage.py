"""Intermediate tables and files in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read
    back: later jobs read only the columns they need, and a lost executor
    costs nothing that was finished."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_defaults(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` alone, so that further columns, whatever their
    names, can't clash with those that an operator adds."""
    return df.select(*[df[c] for c in columns])


def cores(spark: SparkSession) -> int:
    """Tasks that the session runs at a time."""
    return max(1, spark.sparkContext.defaultParallelism)
