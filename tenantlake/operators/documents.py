"""JSON documents in a text column: typed fields by path, and entries of
arrays of objects. Bad documents never fail a job; they are flagged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.validation import violations


def typed_at(doc: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` when it has the JSON kind ``type_name`` asks for."""
    if type_name == "string":
        return J.string_at(doc, path)
    if type_name in ("int", "bigint"):
        return J.integer_at(doc, path, type_name)
    if type_name == "double":
        value = J.field(doc, path)
        return F.when(J.kind(value) == "number", F.try_variant_get(value, "$", "double"))
    if type_name == "boolean":
        value = J.field(doc, path)
        return F.when(J.kind(value) == "boolean", F.try_variant_get(value, "$", "boolean"))
    raise ValueError(f"unsupported field type {type_name!r}")


def extract_fields(df: DataFrame, column: str, fields: Mapping[str, tuple[str, str]],
                   required: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from the JSON object in ``column``.

    ``fields`` maps an output name to ``(path, type)``; ``parsed`` tells
    whether the text is one JSON object (if not, every field is NULL);
    ``missing`` lists, sorted, the ``required`` fields that came out NULL.
    """
    rows = df.withColumn("_doc", J.parse(F.col(column)))
    parsed = J.is_object(F.col(column), F.col("_doc"))
    doc = F.when(parsed, F.col("_doc"))
    typed = {name: typed_at(doc, path, type_name) for name, (path, type_name) in fields.items()}
    missing = violations({name: typed[name].isNotNull() for name in required})
    return rows.select(*keep, parsed.alias("parsed"), *[c.alias(n) for n, c in typed.items()],
                       missing.alias("missing"))


def select_entries(df: DataFrame, column: str, array_path: str, key: str, wanted: str, value: str,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per object in the array at ``array_path`` whose string ``key``
    equals ``wanted``: its 0-based ``position`` and its string ``value``."""
    rows = df.withColumn("_doc", J.parse(F.col(column))).filter(J.is_object(F.col(column), F.col("_doc")))
    entries = rows.select(*keep, F.posexplode(F.try_variant_get("_doc", array_path, "array<variant>"))
                          .alias("position", "_entry"))
    match = F.coalesce(J.string_at(F.col("_entry"), f"$.{key}") == wanted, F.lit(False))
    return entries.filter(match).select(*keep, F.col("position").cast("int").alias("position"),
                                        J.string_at(F.col("_entry"), f"$.{value}").alias(value))
