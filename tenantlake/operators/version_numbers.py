"""First version number of every segment of a secret's write log.

A segment runs from one put to the next. It makes one version for the put and one
for each accepted patch, and a patch is accepted unless the current version is
deleted or destroyed. Destroys and undeletes name versions by number, so how many
patches a segment accepts may depend on the number that it starts with. Nearly all
starts give the same count; a few give another. A segment is therefore held as a
function: the usual count and the starts that differ.

Two neighbours make one such function again. Segments are joined into blocks,
blocks into larger ones, until a path has one left; then the starts are handed down
the same way. A path of n segments takes about log(n) rounds, with 1024 as the base,
and no task gets more than one block of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import stored

BLOCK = 1024
PATH = ["mount", "path"]
STEPS = "mount string, path string, at long, least long, most long, usual long, starts array<long>, counts array<long>"


def _numbers(values) -> list[int]:
    return [] if values is None else [int(v) for v in values if v is not None and not pd.isna(v)]


def _versions_made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each segment, from its operations in order: versions made as a
    function of the first one's number, which lies between ``least`` and ``most``."""
    key, rows = None, []

    def closed():
        if key is not None:
            other = {s: n for s, n in {**ended, **{s: t[1] for s, t in tracks.items()}}.items() if n != usual[1]}
            rows.append((*key, least, most, usual[1], list(other), list(other.values())))

    for batch in batches:
        for mount, path, seg, patched, op, versions in zip(
                *[batch[c].tolist() for c in ("mount", "path", "seg", "patched", "op", "versions")], strict=True):
            if key != (mount, path, seg):
                closed()
                # Whether the current version is deleted, and versions made: usually, and
                # for starts for which that has turned out differently.
                key, usual, tracks, ended = (mount, path, seg), [False, 1], {}, {}
                least, most = seg, seg + patched
            elif op == "patch":
                for track in (usual, *tracks.values()):
                    track[1] += not track[0]
            elif op == "delete":
                for track in (usual, *tracks.values()):
                    track[0] = True
            elif op == "destroy" or op == "undelete":
                named = set(_numbers(versions))
                hit = [s for s, track in tracks.items() if s + track[1] - 1 in named]
                if op == "destroy" or usual[0]:
                    for start in {n - usual[1] + 1 for n in named} - tracks.keys() - ended.keys():
                        if least <= start <= most:
                            tracks[start] = list(usual)
                            hit.append(start)
                for start in hit:
                    if op == "destroy":  # no patch is accepted from here on
                        ended[start] = tracks.pop(start)[1]
                    else:
                        tracks[start][0] = False
        yield pd.DataFrame(rows, columns=["mount", "path", "at", "least", "most", "usual", "starts", "counts"])
        rows.clear()
    closed()
    yield pd.DataFrame(rows, columns=["mount", "path", "at", "least", "most", "usual", "starts", "counts"])


def _members(batches: Iterator[pd.DataFrame], extra: str) -> Iterator[tuple]:
    for batch in batches:
        for row in batch[["mount", "path", "block", "at", "least", "most", "usual", "starts", "counts", extra]].itertuples(index=False):
            yield row[:3], row, dict(zip(row.starts, row.counts, strict=True))


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One function for each block of neighbours."""
    key, rows = None, []
    for block, row, other in _members(batches, "at"):
        if block != key:
            key, made, differs = block, 0, {}
            rows.append([*block, row.least, row.most, 0, [], []])
        for start, n in differs.items():
            differs[start] = n + other.get(start + n, row.usual)
        for start, n in other.items():
            if rows[-1][3] <= start - made <= rows[-1][4]:
                differs.setdefault(start - made, made + n)
        made += row.usual
        differs = {start: n for start, n in differs.items() if n != made}
        rows[-1][5:] = made, list(differs), list(differs.values())
    yield pd.DataFrame(rows, columns=["mount", "path", "at", "least", "most", "usual", "starts", "counts"])


def _handed_down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each member's first version, from its block's."""
    key, rows = None, []
    for block, row, other in _members(batches, "first"):
        if block != key:
            key, first = block, int(row.first)
        rows.append((row.mount, row.path, row.at, first))
        first += other.get(first, row.usual)
    yield pd.DataFrame(rows, columns=["mount", "path", "at", "first"])


def _in_order(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, order)


def first_versions(operations: DataFrame) -> DataFrame:
    """``mount``, ``path``, ``seg`` and ``first``, the number of the version that the
    segment's put makes.

    ``operations`` holds the log from each path's first put on: ``seg``, the puts so
    far, and ``patched``, the patches so far, besides the log's own columns.
    """
    levels = [stored(_in_order(operations, [*PATH, "seg"], "op_id").mapInPandas(_versions_made, STEPS), "segment-versions")]
    block = F.floor(F.col("at") / BLOCK)
    while (levels[-1].agg(F.max("at")).first()[0] or 0) >= BLOCK:
        members = _in_order(levels[-1].withColumn("block", block), [*PATH, "block"], "at")
        levels.append(stored(members.mapInPandas(_joined, STEPS), "segment-versions"))
    firsts = None
    for level in reversed(levels):
        members = level.withColumn("block", block)
        if firsts is None:
            members = members.withColumn("first", F.lit(1))
        else:
            members = members.join(firsts.withColumnRenamed("at", "block"), [*PATH, "block"])
        firsts = _in_order(members, [*PATH, "block"], "at").mapInPandas(
            _handed_down, "mount string, path string, at long, first long")
    return firsts.withColumnRenamed("at", "seg")
