"""Column rules of the governed tenant tables.

Lengths count characters. A value longer than its limit is first cut to the
limit when everything beyond the limit is spaces, as a database does when it
stores into a bounded text column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import json as J


def cut_to_limit(value: Column, limit: int) -> Column:
    """``value`` cut to ``limit`` characters when the excess is only spaces."""
    excess = F.substring(value, limit + 1, 1 << 30)
    return F.when((F.length(value) > limit) & excess.rlike(r"^ +\z"),
                  F.substring(value, 1, limit)).otherwise(value)


def length_ok(value: Column, low: int, high: int) -> Column:
    """Not NULL and ``low <= length <= high`` (after the cut to ``high``)."""
    n = F.length(cut_to_limit(value, high))
    return F.coalesce(n.between(low, high), F.lit(False))


def schema_name_ok(value: Column, prefix: str, limit: int = 64) -> Column:
    """At most ``limit`` characters and wholly ``prefix`` plus digits, any case."""
    cut = cut_to_limit(value, limit)
    pattern = "(?i)^" + prefix.replace("_", "[_]") + r"[0-9]+\z"
    return F.coalesce((F.length(cut) <= limit) & cut.rlike(pattern), F.lit(False))


def json_ok(value: Column) -> Column:
    """NULL or one syntactically valid JSON value."""
    return value.isNull() | J.is_valid(value)


def violations(checks: dict[str, Column]) -> Column:
    """Sorted names of the failed checks (``checks`` maps name -> passes)."""
    failed = [F.when(~ok, F.lit(name)) for name, ok in sorted(checks.items())]
    return F.array_sort(F.array_compact(F.array(*failed)))
