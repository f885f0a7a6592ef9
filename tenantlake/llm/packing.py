"""Training sequences packed with lexically near documents."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.hashing import text_slices
from tenantlake.llm.tokens import encoder, shared_tokenizer

SHARD_BYTES = 6 << 20  # text that one index holds, about
COMMON = 8  # terms in at least one document of so many have a row of weights for all documents
DROPPED = 10  # the index is rid of used documents once they are one in so many
K1, B = 1.2, 0.75
PIECES = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
         id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs the ids of every whole text, each followed by ``end_id``, into
    sequences of at most ``length``, and returns their pieces: ``id``,
    ``start`` (place in the document), ``length``, ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).

    Documents are dealt over shards by hash, and each shard has an inverted
    index with BM25 weights. A seed document, the first unused one, starts a
    sequence; the index returns the unused documents nearest to it, which
    fill the sequence one after the other. What of the last one has no room
    starts the next sequence. A text longer than a sequence fills sequences of
    its own first. So every sequence but a shard's last is full.

    ``tokenizer`` is a tokenizer's JSON. A null text is an empty one, which
    still has its end id. Rows with equal ids are separate documents.
    """
    spark = documents.sparkSession
    given = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = given.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    spread = F.xxhash64("id", F.when(F.col("id").isNull(), F.xxhash64("text")))
    shared = shared_tokenizer(spark, tokenizer)

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        encode = encoder(shared.value)
        end = np.array([end_id], encode.dtype).tobytes()
        ids = [
            np.frombuffer(x + end, encode.dtype)
            for _, texts in text_slices(table["text"].combine_chunks(), 1 << 23) for x in encode.encode(texts.to_pylist())
        ]
        rows = _packed(table["id"].to_pylist(), ids, length, table["shard"][0].as_py() << 32)
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                    [x.split()[0] for x in PIECES.split(", ")])

    return given.withColumn("shard", F.pmod(spread, F.lit(shards))).groupBy("shard").applyInArrow(packed, PIECES)


def _packed(keys: list, ids: list[np.ndarray], length: int, sequence: int) -> list[tuple]:
    index, used, rows, room = Index(ids), np.zeros(len(ids), bool), [], length

    def put(doc: int) -> None:
        nonlocal sequence, room
        used[doc], start = True, 0
        while start < len(ids[doc]):
            part = ids[doc][start : start + room]
            crc = zlib.crc32(part.astype("<u4").tobytes())
            rows.append((keys[doc], start, len(part), crc, len(ids[doc]), sequence, length - room))
            start, room = start + len(part), room - len(part)
            if room == 0:
                sequence, room = sequence + 1, length

    for first in range(len(ids)):
        if used[first]:
            continue
        seed = first
        put(seed)
        while seed is not None:
            here, last, seed = sequence, seed, None
            for near in index.nearest(last, used):
                put(near)
                if sequence != here:
                    seed = near  # its end leads the next sequence, and its neighbours follow
                    break
    return rows


class Index:
    """Inverted index of documents given by their token ids, with BM25 weights."""

    def __init__(self, ids: list[np.ndarray]):
        sizes = np.array([len(x) for x in ids])
        places = np.repeat(np.arange(len(ids), dtype=np.int64) << 32, sizes)
        pairs, often = np.unique(places | np.concatenate(ids), return_counts=True)
        docs, terms, often = (pairs >> 32).astype(np.int32), pairs & 0xFFFFFFFF, often.astype(np.float32)
        self._ends = np.searchsorted(docs, np.arange(len(ids) + 1))
        in_docs = np.bincount(terms)
        idf = np.log1p((len(ids) - in_docs + 0.5) / (in_docs + 0.5)).astype(np.float32)
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        weight = idf[terms] * often * (K1 + 1) / (often + norm[docs].astype(np.float32))
        order = np.argsort(terms, kind="stable")
        self._left, self._terms, self._docs, self._weights = np.arange(len(ids)), terms, docs[order], weight[order]
        self._lists = np.r_[0, np.cumsum(in_docs)]
        common = np.flatnonzero(in_docs * COMMON >= len(ids))
        self._row = np.full(len(in_docs), -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), len(ids)), np.float32)
        dense = self._row[terms] >= 0
        self._rows[self._row[terms[dense]], docs[dense]] = weight[dense]

    def _drop(self, used: np.ndarray) -> None:
        """Takes used documents out of the lists; the others keep their weights."""
        stay = ~used[self._left]
        self._left, place = self._left[stay], np.cumsum(stay, dtype=np.int32) - 1
        held = stay[self._docs]
        self._lists = np.r_[0, np.cumsum(held)][self._lists]
        self._docs, self._weights, self._rows = place[self._docs[held]], self._weights[held], self._rows.compress(stay, 1)

    def nearest(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share any of the seed's terms, best first; ties
        by place. All of its terms count. Used ones stay used in later calls."""
        if np.count_nonzero(used[self._left]) * DROPPED > len(self._left):
            self._drop(used)
        terms = self._terms[self._ends[seed] : self._ends[seed + 1]]
        rows = self._row[terms]
        rare, first = terms[rows < 0], self._lists
        sizes = first[rare + 1] - first[rare]
        found = np.repeat(first[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        score = np.bincount(self._docs[found], self._weights[found], len(self._left)) + self._rows[rows[rows >= 0]].sum(axis=0)
        score[used[self._left]] = 0
        found = np.flatnonzero(score)
        return self._left[found[np.argsort(-score[found], kind="stable")]]
