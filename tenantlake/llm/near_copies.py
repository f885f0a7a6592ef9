"""Exact similarity join of texts on their sets of word n-grams.

Two texts link when their sets' Jaccard similarity reaches a threshold. This is
a T-occurrence search: of a text's n shingles, a partner holds at least
T = ceil(threshold * n). Most lists of the inverted index needn't be merged:
when the T - 1 longest are set aside, a partner is still on one of the others,
the short ones; the long lists are then only probed for the partners found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm.bitmaps import bitmap, is_set
from tenantlake.llm.hashing import mixed, run_hashes, text_slices, word_hashes
from tenantlake.llm.storage import written
from tenantlake.operators.components import connected_components

SAMPLED = np.uint64(int(0.3 * 2**64))  # shingles below it tell whether a text may have a partner
BLOCK = 1 << 21  # shingles that one index holds, about


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z as a-z.
    A text with fewer words has its whole sequence as its only one; a text
    without words, or null, has none."""
    hashes, ends = word_hashes(texts, fold_case=True)
    runs, sets = run_hashes(hashes, words), []
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            sets.append(mixed(run_hashes(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def least_overlap(n, percent: int):
    """Shingles that any partner of a set of ``n`` shares with it."""
    return -(-percent * n // 100)


def shared_runs(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of runs in a sorted set, of which any two sets that link share one.

    A run is ``k`` shingles that follow each other in the sorted set, taken as a
    ring. A shingle that only this set has breaks k of its n runs, one that only
    the partner has breaks k - 1. Links allow so few of both that at most
    k * (100 - percent) % of the runs break; k is the largest number for which
    some stay whole. Of the runs in order of their hashes, the first common one
    comes no later than right after as many as can break, so the others aren't
    needed. Texts that merely quote the same passage rarely share a run, as
    shingles of the rest of either text lie in between. Sets of fewer than k
    shingles only link with equal ones.
    """
    k = 99 // max(1, 100 - percent)
    if len(shingles) < k:
        return np.empty(0, np.uint64)
    runs = run_hashes(np.concatenate([shingles, shingles[: k - 1]]), k)
    return np.sort(runs)[: k * (100 - percent) * len(shingles) // 100 + 1]


def near_copy_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for each row: the least id that
    can be reached over links, the row's own included.

    Texts link when 100 * intersection >= ``percent`` * union of their sets.
    Texts with equal sets form a class, of which one member goes on. A text
    goes on only if enough of its shingles occur in other texts as well. Those
    that share a run of shingles form families; each family, in blocks if it is
    large, is searched with an inverted index, where texts that are already
    connected aren't compared again. A row without words is on its own.
    """
    given = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = given.schema["id"].dataType.simpleString()

    def low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                sets = np.concatenate(shingle_sets(texts, words))
                found, n = np.unique(sets[sets < SAMPLED], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = written(given.select("text").mapInArrow(low, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where("n > 1"), "shared-shingles")
    shared = documents.sparkSession.sparkContext.broadcast(bitmap(counts, "shingle"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in text_slices(batch["text"]):
                sets, kept = shingle_sets(texts, words), []
                for s in sets:
                    sample = s[s < SAMPLED]
                    may_lack = len(s) - least_overlap(len(s), percent)
                    if len(s) and is_set(shared.value, sample).sum() >= len(sample) - may_lack:
                        kept.append(s.tobytes())
                    else:
                        kept.append(None)
                digests = [[int(mixed(s ^ np.uint64(k)).sum(dtype=np.uint64)) - 2**63 for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     *[pa.array(d, pa.int64()) for d in digests], pa.array(kept, pa.binary())],
                    ["id", "n", "d1", "d2", "shingles"])

    texts = written(given.mapInArrow(described, f"id {id_type}, n long, d1 long, d2 long, shingles binary"), "shingle-sets")
    shared.unpersist()
    same = ["n", "d1", "d2"]
    classes = written(texts.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")
    active = written(
        texts.where("shingles is not null and id is not null").groupBy(*same).agg(F.min("id").alias("id"), F.first("shingles").alias("shingles")),
        "active-sets")
    links = _links(active, id_type, percent)
    groups = connected_components(links)
    of_class = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return texts.select("id", *same).join(of_class, same, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def families(active: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``family`` of the texts that share a run with another: texts of
    different families don't link."""
    id_type = active.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [shared_runs(np.frombuffer(s, np.uint64), percent) for s in batch["shingles"].to_pylist()]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(np.concatenate(keys).view(np.int64))], ["id", "run"])

    keyed = active.select("id", "shingles").mapInArrow(runs, f"id {id_type}, run long")
    first = F.min("id").over(Window.partitionBy("run"))
    stars = keyed.select(F.col("id").alias("a"), first.alias("b")).where("a != b")
    members = connected_components(stars)
    return members.union(members.select("component", "component").distinct()).toDF("id", "family")


def _links(active: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Links that connect all texts that links connect, though not all links."""
    members = families(active, percent)
    sized = active.select("id", "n").join(members, "id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    # Each pair of blocks of a family meets in one task.
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (
        active.join(members, "id").join(blocks, "family").withColumn("block", block).withColumn("other", other)
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "shingles")
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        first = None if low == high else int((table["block"].to_numpy() == low).sum())
        found = divide_skip(sets, percent, first)
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array([a for a, _ in found], pa.int64())), "b": ids.take(pa.array([b for _, b in found], pa.int64()))})

    return paired.groupBy("family", "low", "high").applyInArrow(search, f"a {id_type}, b {id_type}")


def divide_skip(sets: list[np.ndarray], percent: int, first: int | None = None) -> list[tuple[int, int]]:
    """Links among ``sets`` that connect all that can be connected.

    With ``first`` below their number, only pairs of one of the first so many
    sets and one of the others count.

    A list whose sets are all connected can't give another link, so it isn't
    merged again: a group of n near copies takes time in proportion to n.
    """
    n_sets, sizes = len(sets), np.array([len(s) for s in sets])
    first = n_sets if first is None else first
    across = first < n_sets
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    # The lists as one sorted array of (shingle, set), in which a pair can be looked up.
    lists = np.sort(flat * n_sets + np.repeat(np.arange(n_sets), sizes))
    ends = np.searchsorted(lists, np.arange(len(shingles) + 1) * n_sets)
    lengths = np.diff(ends)
    connected = lengths < 2  # lists whose sets are all in one group
    group, members, links = np.arange(n_sets), [[i] for i in range(n_sets)], []

    def link(a: int, b: int) -> None:
        links.append((a, b))
        low, high = sorted((group[a], group[b]), key=lambda g: len(members[g]))
        group[members[low]] = high
        members[high] += members[low]
        members[low] = []

    for a in range(min(first, n_sets - 1)):
        mine = own[a][np.argsort(lengths[own[a]], kind="stable")]
        n_short = sizes[a] - least_overlap(sizes[a], percent) + 1
        short, long = mine[:n_short], mine[n_short:]
        short = short[~connected[short]]
        if not len(short):
            continue
        merged = np.concatenate([lists[ends[s] : ends[s + 1]] for s in short]) % n_sets
        later = merged[(merged >= (first if across else a + 1)) & (group[merged] != group[a])]
        found, hits = np.unique(later, return_counts=True)
        fits = (percent * sizes[found] <= 100 * sizes[a]) & (percent * sizes[a] <= 100 * sizes[found])
        found, hits = found[fits], hits[fits]
        while len(found):
            some = found[:256]
            probes = long[:, None] * n_sets + some
            at = np.minimum(np.searchsorted(lists, probes), len(lists) - 1)
            both = hits[:256] + (lists[at] == probes).sum(axis=0)
            for b in some[100 * both >= percent * (sizes[a] + sizes[some] - both)].tolist():
                if group[a] != group[b]:
                    link(a, b)
            left = group[found[256:]] != group[a]
            found, hits = found[256:][left], hits[256:][left]
        starts = np.cumsum(lengths[short]) - lengths[short]
        connected[short] = np.logical_and.reduceat(group[merged] == group[a], starts)
    return links


def one_of_each(documents: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` without near copies: of each group the document with the
    least id stays. Rows equal in id and text are one document; rows with a
    null id are in no group and stay."""
    firsts = near_copy_groups(documents, id, text, **options).where("id is null or id = component_id").select(
        F.col("id").alias("first_id")).distinct()
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.col(id).alias("id"))
    kept = rows.join(firsts, F.col("id").eqNullSafe(F.col("first_id"))).select("row.*")
    return kept.dropDuplicates([id, text])
