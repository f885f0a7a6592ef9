"""SimHash fingerprints of texts and the groups that near ones form.

Fingerprints that differ in few bits are found by the general pigeonhole
principle: the 64 bits are dealt to parts, each with a threshold of its own. When
the thresholds, each raised by one, add up to one more than the bits that may
differ, two near fingerprints stay within the threshold of at least one part. Bits
that go together share a part, and widths and thresholds are chosen so that the
fewest candidates are expected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.storage import written
from tenantlake.operators.components import connected_components

BITS = 64
GROUP = 8  # bits that are dealt together
ROW = 200  # comparisons that cost as much as a row in a shuffle
CELL = 1 << 16  # rows that a task compares at a time, about
BLOCK = 1 << 14  # most fingerprints of one bucket in a block
SHINGLES = 1 << 16  # hashes held at a time


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if it is in over half of the XXH64 hashes of
    the runs of ``words`` words, A-Z as a-z, repeats included. A text with fewer
    words has its whole sequence as its only run; without words it is zero."""
    plain = re.sub(rb"[\t-\r ]+", b" ", (text or "").encode().lower()).strip(b" ")
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    runs = max(1, len(gaps) + 2 - words)
    starts, ends = np.r_[0, gaps + 1][:runs], np.r_[gaps, len(plain)][-runs:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, runs, SHINGLES):
        some = zip(starts[i : i + SHINGLES].tolist(), ends[i : i + SHINGLES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], seed) for a, b in some], np.uint64)
        counts += _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each value, the lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _added(fingerprints: DataFrame, counts) -> np.ndarray:
    """Sum over all rows of the vectors that ``counts`` makes of the fingerprints."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(counts(batch["print"].to_numpy().view(np.uint64)) for batch in batches)
        at = np.flatnonzero(total) if np.ndim(total) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.atleast_1d(total)[at], pa.int64())], ["at", "n"])

    sums = fingerprints.mapInArrow(own, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(BITS * BITS)
    found[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return found


def grouped_bits(both: np.ndarray, n: int) -> np.ndarray:
    """The 64 bits in an order in which those that go together are neighbours.
    ``both`` counts the fingerprints in which two bits are set."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda bit: (alike[bit, order[-GROUP:]].sum(), -bit)))
        left.remove(order[-1])
    return np.array(order)


def best_parts(counts: np.ndarray, n: int, differ: int) -> list[tuple[int, int, int]]:
    """Parts as (first group, last group + 1, threshold) for which the least work is
    expected. ``counts`` holds how often each group of 8 bits has each value.

    For every run of groups and threshold the candidate pairs are estimated from how
    far apart the values of two fingerprints are, taking groups as independent. The
    best choice is then built up group by group. Groups may be left out.
    """
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    chance = [np.bincount(apart.ravel(), np.outer(c, c).ravel() / n**2, GROUP + 1) for c in counts]
    groups, needed = len(counts), differ + 1
    best = {(0, 0): (0.0, [])}
    for end in range(1, groups + 1):
        for done in range(needed + 1):
            options = [best[end - 1, done]] if (end - 1, done) in best else []
            within = np.ones(1)
            for start in range(end - 1, -1, -1):
                within, width = np.convolve(within, chance[start]), GROUP * (end - start)
                for t in range(done):
                    if (start, done - t - 1) in best:
                        pairs = n * n / 2 * sum(within[d] * comb(width - d, t - d) for d in range(t + 1))
                        cost, parts = best[start, done - t - 1]
                        options.append((cost + pairs + ROW * n * comb(width, t), [*parts, (start, end, t)]))
            if options:
                best[end, done] = min(options)
    return best[groups, needed][1]


def near_links(prints: np.ndarray, differ: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked pairs that connect all fingerprints which links connect.

    Whatever has been reached leaves the search, so that a large group of near
    fingerprints takes few comparisons. With ``first`` below their number, only
    pairs of one of the first so many and one of the others count.
    """
    a, b, left, reached = [], [], np.arange(len(prints)), []
    while len(left) or reached:
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        hit = np.bitwise_count(prints[left] ^ prints[at]) <= differ
        if first < len(prints):
            hit &= (left < first) != (at < first)
        if hit.any():
            found, left = left[hit], left[~hit]
            a.append(np.full(len(found), at))
            b.append(found)
            reached += found.tolist()
    none = [np.empty(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def near_fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text", differ: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each
    row: the least id that can be reached over links, the row's own included.

    Texts link when their fingerprints differ in ``differ`` bits or fewer. Null and
    empty texts have the fingerprint zero and link like any other. Rows with equal
    ids or texts stay; one with a null id belongs to the component of its
    fingerprint, which is null if only such rows are in it.
    """
    given = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    id_type = given.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py()) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "print"])

    texts = written(given.mapInArrow(hashed, f"id {id_type}, print long"), "fingerprints")
    classes = written(texts.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = _links(classes, differ)
    groups = connected_components(links)
    named = classes.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    named = named.join(least, "group").select("print", "component_id")
    return texts.join(named, "print").select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _links(classes: DataFrame, differ: int) -> DataFrame:
    n = classes.count()
    if n < 2:
        return classes.select(F.col("print").alias("a"), F.col("print").alias("b"))
    both = _added(classes, lambda x: (_bits(x).astype(np.float32).T @ _bits(x).astype(np.float32)).ravel().astype(np.int64))
    order = grouped_bits(both.reshape(BITS, BITS), n)
    at = 256 * np.arange(BITS // GROUP)
    counts = _added(classes, lambda x: np.bincount(
        (np.packbits(_bits(x)[:, order], axis=1).astype(np.int64) + at).ravel(), minlength=256 * len(at)))
    parts = best_parts(counts[: 256 * len(at)].reshape(-1, 256), n, differ)

    # A fingerprint stands in one bucket for each choice of the bits that may differ in a part.
    masks = []
    for start, end, threshold in parts:
        bits = [1 << int(bit) for bit in order[GROUP * start : GROUP * end]]
        masks += [sum(bits) - sum(some) for some in combinations(bits, threshold)]
    mask = F.explode(F.array(*[F.lit(m - (m >> 63 << 64)) for m in masks]))
    rows = classes.select("print", mask.alias("mask")).withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
    sizes = written(rows.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1"), "fingerprint-buckets")
    rows = rows.join(sizes, ["mask", "value"])
    # Each two blocks of a large bucket meet in one task.
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("print"), blocks)
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    total = sizes.agg(F.sum(F.col("size") * blocks)).first()[0] or 0
    cell = F.pmod(F.xxhash64("mask", "value", "low", "high"), F.lit(total // CELL + 1))
    rows = rows.select("mask", "value", "print", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")).withColumn("cell", cell)

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("mask", "value", "low", "high", "block")])
        bucket = np.stack([table[c].to_numpy() for c in ("mask", "value", "low", "high")])
        starts = np.r_[0, np.flatnonzero((bucket[:, 1:] != bucket[:, :-1]).any(axis=0)) + 1, table.num_rows]
        prints, second = table["print"].to_numpy().view(np.uint64), table["block"].to_numpy() != bucket[2]
        a, b = [], []
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            across = int((~second[i:j]).sum())
            for out, found in zip((a, b), near_links(prints[i:j], differ, across), strict=True):
                out.append(prints[i:j][found])
        return pa.table({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return rows.groupBy("cell").applyInArrow(compared, "a long, b long")
