"""IPv4 text and CIDR blocks as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dotted decimal parts of one to three digits, nothing before or after.
_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _part(text: Column, i: int) -> Column:
    return F.regexp_extract(text, _DOTTED, i).cast("bigint")


def is_ipv4(text: Column) -> Column:
    """True when ``text`` is four dotted decimal parts, each 0 to 255."""
    ok = F.coalesce(text.rlike(_DOTTED), F.lit(False))
    for i in range(1, 5):
        ok = ok & (F.coalesce(_part(text, i), F.lit(256)) <= 255)
    return F.coalesce(ok, F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """Address as a long, NULL when ``text`` is not a valid dotted IPv4."""
    value = (
        F.shiftleft(_part(text, 1), 24)
        + F.shiftleft(_part(text, 2), 16)
        + F.shiftleft(_part(text, 3), 8)
        + _part(text, 4)
    )
    return F.when(is_ipv4(text), value)


def parse_cidr(cidr: str) -> tuple[int, int]:
    """``'10.0.0.0/16'`` -> (network as int, prefix length)."""
    address, _, length = cidr.partition("/")
    parts = [int(p) for p in address.split(".")]
    if len(parts) != 4 or not all(0 <= p <= 255 for p in parts):
        raise ValueError(f"not an IPv4 CIDR block: {cidr!r}")
    prefix = int(length) if length else 32
    if not 0 <= prefix <= 32:
        raise ValueError(f"bad prefix length in {cidr!r}")
    network = (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
    return network, prefix


def in_cidr(address: Column, cidr: str) -> Column:
    """True when the long ``address`` lies in ``cidr``; NULL address gives false."""
    network, prefix = parse_cidr(cidr)
    shift = 32 - prefix
    return F.coalesce(
        F.shiftright(address, shift) == F.lit(network >> shift), F.lit(False)
    )
