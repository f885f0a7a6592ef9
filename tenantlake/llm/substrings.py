"""Removal of long word sequences that occur more than once in a corpus.

The corpus is taken as a De Bruijn graph of word k-mers. Of each window of
``window`` words one k-mer, that with the least hash, is its node, so equal
windows always have equal nodes, and few k-mers are nodes at all. The stretch
of text whose windows share a node's occurrence is an edge through that node.
Edges that equal each other word for word form a path without branches and
compact to one row with a count: if there are several, all their windows are
repeated. Only where different edges meet in one node, as at the borders of a
repeated passage, their windows are compared one by one. Source coordinates
(document, word) lead from the repeated edges and windows back to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantlake.llm.bitmaps import bitmap, is_set
from tenantlake.llm.hashing import mixed, run_hashes, text_slices, word_hashes

NODE = 12  # words of a node's k-mer, at most


def _edges(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Edges of ``texts``: ``doc`` (place in the array), ``node``, ``edge`` (hash of
    all its words), ``start`` (first window's first word) and ``n`` windows,
    whose hashes follow from ``first`` on in ``windows``."""
    hashes, ends = word_hashes(texts)
    k = min(NODE, window)
    windows, least = run_hashes(hashes, window), run_hashes(hashes, k)
    place = np.arange(len(least))
    # Least k-mer of each window, the leftmost among equals, by doubling spans.
    span, want = 1, window - k + 1
    while span < want:
        step = min(span, want - span)
        n = len(least) - step
        if n <= 0:
            break
        right = least[step:] < least[:n]
        least, place = np.where(right, least[step:], least[:n]), np.where(right, place[step:], place[:n])
        span += step
    n = len(windows)
    doc = np.searchsorted(ends, np.arange(n), "right") - 1
    whole = np.flatnonzero(np.arange(n) + window <= ends[doc + 1])  # windows within one text
    node, place, doc = least[whole], place[whole], doc[whole]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])][: len(whole)])
    size = np.diff(np.r_[new, len(whole)])
    windows = windows[whole]
    edge = mixed(windows[new] ^ mixed(windows[new + size - 1] + size.astype(np.uint64)))
    return {"doc": doc[new], "node": node[new], "edge": edge, "start": whole[new] - ends[doc[new]], "n": size,
            "first": new, "windows": windows}


def repeated_spans(documents: DataFrame, id: str = "id", text: str = "text", window: int = 35) -> DataFrame:
    """Where texts hold sequences of ``window`` words that also start elsewhere:
    ``id``, ``start`` and ``stop`` in words. Spans may overlap."""
    given = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                found, n = np.unique(_edges(texts, window)["node"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["node", "n"])

    counts = given.select("text").mapInArrow(nodes, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    shared = documents.sparkSession.sparkContext.broadcast(bitmap(counts.where("n > 1"), "node"))
    id_type = given.schema["id"].dataType.simpleString()

    def repeated(with_windows: bool):
        def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, texts in text_slices(batch["text"]):
                    e = _edges(texts, window)
                    take = np.flatnonzero(is_set(shared.value, e["node"]))
                    columns = {
                        "id": batch["id"].take(pa.array(e["doc"][take] + i)), "node": pa.array(e["node"][take].view(np.int64)),
                        "edge": pa.array(e["edge"][take].view(np.int64)), "start": pa.array(e["start"][take].astype(np.int32)),
                        "n": pa.array(e["n"][take].astype(np.int32)),
                    }
                    if with_windows:
                        data = e["windows"].view(np.int64)
                        columns["windows"] = pa.array(
                            [data[a : a + n].tobytes() for a, n in zip(e["first"][take], e["n"][take], strict=True)], pa.binary())
                    yield pa.RecordBatch.from_pydict(columns)

        schema = f"id {id_type}, node long, edge long, start int, n int" + ", windows binary" * with_windows
        return given.mapInArrow(edges, schema)

    compacted = repeated(True).groupBy("node", "edge").agg(
        F.count("*").alias("times"), F.first("windows").alias("windows"), F.first(F.struct("id", "start")).alias("at"))
    alone = compacted.groupBy("node").agg(F.count("*").alias("edges")).where("edges > 1")
    meeting = compacted.join(alone, "node").select("node", "times", "at", "windows")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch["windows"]).to_numpy() // 8
            row = np.repeat(np.arange(len(sizes)), sizes)
            step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            data = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.int64)
            part = batch.select(["node", "times", "at"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(step.astype(np.int32)), pa.array(data)],
                                             ["node", "times", "at", "step", "window"])

    windows = meeting.mapInArrow(
        single, f"node long, times long, at struct<id: {id_type}, start: int>, step int, window long")
    several = windows.groupBy("node", "window").agg(F.count("*").alias("edges")).where("edges > 1")
    start = F.col("at.start") + F.col("step")
    partly = windows.where("times = 1").join(several, ["node", "window"]).select(
        "at.id", start.alias("start"), (start + window).alias("stop"))
    wholly = repeated(False).join(compacted.where("times > 1").select("node", "edge"), ["node", "edge"]).select(
        "id", "start", (F.col("start") + F.col("n") - 1 + window).alias("stop"))
    return wholly.union(partly)


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Removes every word that lies in a sequence of ``window`` words which also
    starts anywhere else, in the same document or another.

    Returns the columns of ``documents`` with the new text, and ``n_words``
    (before), ``n_removed`` and ``kept_sha256`` of the kept words joined by
    single spaces. A text that loses nothing stays as it is; of others the
    kept words remain, joined by single spaces. A null text has no words and
    stays null. Sequences are judged on the input, so all their occurrences
    go. Rows with equal id and text are told apart as two documents: their
    sequences repeat each other.
    """
    key = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("digest"))
    spans = repeated_spans(documents.select(key.alias("id"), F.col(text).alias("text")), window=window)
    removed = spans.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    names = documents.columns
    rest = F.struct(*[documents[c].alias(f"c{i}") for i, c in enumerate(names) if c != text], F.lit(0).alias("none"))
    joined = documents.select(key.alias("id"), F.col(text).alias("text"), rest.alias("rest")).join(removed, "id", "left")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in text_slices(batch["text"], 1 << 22):
                part = batch.slice(i, len(texts))
                rows = [_without(t, s) for t, s in zip(texts.to_pylist(), part["spans"].to_pylist(), strict=True)]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part["rest"], *[pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]],
                    ["rest", "text", "n_words", "n_removed", "kept_sha256"])

    # Built from types: as text, it would break at a nested field's name with a space.
    schema = StructType([joined.schema["rest"]])
    for name, kind in (("text", "string"), ("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)
    result = joined.select("text", "rest", "spans").mapInArrow(kept, schema)
    given = [F.col("text").alias(c) if c == text else F.col("rest")[f"c{i}"].alias(c) for i, c in enumerate(names)]
    return result.select(*given, "n_words", "n_removed", "kept_sha256")


def _without(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int, str]:
    words = (text or "").encode().split()
    n = len(words)
    if spans:
        edge = np.zeros(n + 1, np.int64)
        for span in spans:
            edge[span["start"]] += 1
            edge[span["stop"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    kept = b" ".join(words)
    return (text if len(words) == n else kept.decode()), n, n - len(words), hashlib.sha256(kept).hexdigest()
