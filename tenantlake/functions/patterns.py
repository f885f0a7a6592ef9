"""Tag patterns of the two log routers, compiled to anchored regexes.

* Forwarder dialect: ``*`` matches any text, dots included.
* Collector dialect: the tag is split on ``.``; ``*`` matches exactly one
  part and ``**`` matches zero or more parts.

Collector patterns are matched against ``'.' + tag`` so that every part of the
tag, the first included, is preceded by a dot; each pattern part then compiles
to "a dot and one part", and ``**`` to "zero or more of those".
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def forwarder_regex(pattern: str) -> str:
    """Regex for a forwarder-dialect pattern, anchored at both ends."""
    body = ".*".join(re.escape(piece) for piece in pattern.split("*"))
    return f"(?s)^{body}\\z"


def collector_regex(pattern: str) -> str:
    """Regex for a collector-dialect pattern, to match against ``'.' + tag``."""
    tokens = []
    for part in pattern.split("."):
        if part == "**":
            tokens.append("(?:\\.[^.]*)*")
        else:
            one_part = "[^.]*".join(re.escape(piece) for piece in part.split("*"))
            tokens.append("\\." + one_part)
    return "(?s)^" + "".join(tokens) + "\\z"


def matches_forwarder(tag: Column, pattern: str) -> Column:
    """Whole-tag, case-sensitive match in the forwarder dialect."""
    return F.coalesce(tag.rlike(forwarder_regex(pattern)), F.lit(False))


def matches_collector(tag: Column, pattern: str) -> Column:
    """Whole-tag, case-sensitive match in the collector dialect."""
    return F.coalesce(F.concat(F.lit("."), tag).rlike(collector_regex(pattern)), F.lit(False))
