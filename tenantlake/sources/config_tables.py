"""Parallel, typed loading of the tenant configuration tables.

A configuration table is read either from an exported copy or from the
operational database over JDBC, split into ranges of a numeric column so that
many tasks read at once. Every declared column is brought to its declared type;
a row keeps its other values, and ``cast_errors`` names the columns whose
non-NULL source value did not fit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import json as J
from ..functions.validation import cut_to_limit
from .tables import SCHEMAS


def text(limit: int) -> Callable[[Column], Column]:
    """Text of at most ``limit`` characters, not counting spaces in excess."""
    return lambda v: F.when(F.length(cut_to_limit(v, limit)) <= limit, cut_to_limit(v, limit))


def uuid(value: Column) -> Column:
    return F.when(value.rlike(r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"), F.lower(value))


def instant(value: Column) -> Column:
    """A date and time with its offset from UTC; without one it names no instant."""
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:[0-9]{2})?)\z"
    whole = F.regexp_replace(value, r"([+-][0-9]{2})\z", "$1:00")
    return F.when(value.rlike(form), whole.try_cast("timestamp"))


def flag(value: Column) -> Column:
    return F.when(value.isin("t", "true"), True).when(value.isin("f", "false"), False)


def whole_number(value: Column) -> Column:
    return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))


def json(value: Column) -> Column:
    return F.when(J.is_valid(value), value)


_TIMES = {"created_at": instant, "updated_at": instant, "deleted_at": instant, "deleted": flag}
ACCOUNT_READERS = {
    "id": uuid, "name": text(256), "country": text(2), "state": text(256), "city": text(256),
    "schema_id": whole_number, "schema_name": text(64), "details": json, **_TIMES,
}
ADMIN_READERS = {"email": text(1024), **_TIMES}
_TYPES = {"row_id": T.LongType(), "schema_id": T.LongType(), "deleted": T.BooleanType(),
          "created_at": T.TimestampType(), "updated_at": T.TimestampType(), "deleted_at": T.TimestampType()}


def _declared(dump: str) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in SCHEMAS[dump].names])


ACCOUNTS, ADMINS = _declared("accounts_dump"), _declared("admins_dump")


def read_source(spark: SparkSession, source: dict) -> DataFrame:
    """Read a source: ``{"parquet": path}`` or ``{"jdbc": url, "table": t,
    "column": c, "lower": lo, "upper": hi, "partitions": n, "properties": {...}}``."""
    if "parquet" in source:
        return spark.read.parquet(source["parquet"])
    if "jdbc" in source:
        return spark.read.jdbc(
            url=source["jdbc"], table=source["table"], column=source["column"],
            lowerBound=source["lower"], upperBound=source["upper"], numPartitions=source["partitions"],
            properties=source.get("properties", {}),
        )
    raise ValueError(f"unknown source: {sorted(source)}")


def cast_to_schema(df: DataFrame, schema: T.StructType,
                   readers: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Bring ``df`` to ``schema`` column by column, keeping rows whose values
    do not fit and naming those columns in ``cast_errors``. ``readers`` turn text
    into a column's value, or NULL when it does not fit; columns that have none, or
    that have their declared type already and are not text, are cast. Missing
    columns become NULL."""
    cols, errors = [], []
    for field in schema.fields:
        if field.name in df.columns:
            src, given = F.col(field.name), df.schema[field.name].dataType
            if field.name in (readers or {}) and given == T.StringType():
                cast = readers[field.name](src)
            else:
                cast = src if given == field.dataType else src.try_cast(field.dataType)
            errors.append(F.when(src.isNotNull() & cast.isNull(), F.lit(field.name)))
        else:
            cast = F.lit(None).cast(field.dataType)
        cols.append(cast.alias(field.name))
    return df.select(*cols, F.array_compact(F.array(*errors)).alias("cast_errors"))


def load_accounts(spark: SparkSession, source: dict) -> DataFrame:
    return cast_to_schema(read_source(spark, source), ACCOUNTS, ACCOUNT_READERS)


def load_admins(spark: SparkSession, source: dict) -> DataFrame:
    return cast_to_schema(read_source(spark, source), ADMINS, ADMIN_READERS)
