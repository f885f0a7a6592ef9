"""Nearest vectors by inner product over learned partitions.

A sample of the vectors gives a graph of nearest neighbours, which is cut into
equally large parts that few edges cross. A small classifier learns from the
sample in which parts a vector's neighbours lie. It then puts every vector
into its most probable part and sends a query to its several most probable
ones, where all vectors are compared with it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tenantlake.llm.storage import written

BLOCK = 20_000  # vectors of one part that a task compares with queries


def usable(vector: str) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Router:
    """Parts of the vector space, learned from a ``sample`` (its rows)."""

    def __init__(self, sample: np.ndarray, parts: int, near: int = 10, recall: float = 0.97, seed: int = 0):
        random = np.random.default_rng(seed)
        self.scale = np.sqrt((sample.astype(float) ** 2).sum(axis=1).mean()) or 1.0
        rows = (sample / self.scale).astype(np.float32)
        near = min(near, len(rows) - 1)
        links = self._nearest(rows, near)
        part = np.zeros(len(rows), np.int64)
        while part.max() + 1 < parts:
            part = part * 2 + self._halves(links, part, random)
        # What the classifier is to tell: the parts of a vector and its neighbours.
        wanted = np.zeros((len(rows), part.max() + 1), np.float32)
        np.add.at(wanted, (np.arange(len(rows))[:, None], part[np.c_[np.arange(len(rows)), links]]), 1 / (near + 1))
        self._fit(rows, wanted)
        order = np.argsort(-self.scores(sample), axis=1, kind="stable")
        rank = np.argsort(order, axis=1, kind="stable")
        ranks = np.sort(rank[np.arange(len(rows))[:, None], order[links, 0]].ravel())
        self.probes = int(ranks[min(len(ranks) - 1, int(recall * len(ranks)))]) + 1 if len(ranks) else 1

    @staticmethod
    def _nearest(rows: np.ndarray, near: int) -> np.ndarray:
        found = []
        for i in range(0, len(rows), 256):
            scores = rows[i : i + 256] @ rows.T
            scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
            found.append(np.argpartition(-scores, near - 1, axis=1)[:, :near] if near else np.empty((len(scores), 0), int))
        return np.concatenate(found)

    @staticmethod
    def _halves(links: np.ndarray, part: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Cuts each part of the graph into two equal halves: values spread over
        its edges until connected vectors have similar ones; the median parts them."""
        a = np.repeat(np.arange(len(part)), links.shape[1])
        b = links.ravel()
        inside = part[a] == part[b]
        a, b = np.r_[a[inside], b[inside]], np.r_[b[inside], a[inside]]
        degree, size = np.bincount(a, minlength=len(part)) + 1, np.bincount(part)
        value = random.standard_normal(len(part))
        for _ in range(40):
            value = (value + np.bincount(a, value[b], len(part))) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size + 1e-12)[part]
        order = np.lexsort((value, part))
        place = np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size)
        half = np.empty(len(part), np.int64)
        half[order] = place * 2 >= size[part[order]]
        return half

    def _fit(self, rows: np.ndarray, wanted: np.ndarray) -> None:
        """Softmax regression by gradient steps with momentum."""
        inputs = np.c_[rows, np.ones(len(rows), np.float32)]
        self.weights = np.zeros((inputs.shape[1], wanted.shape[1]), np.float32)
        step, rate = np.zeros_like(self.weights), 8.0
        for _ in range(200):
            p = inputs @ self.weights
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            step = 0.9 * step - rate * (inputs.T @ (p - wanted)) / len(rows)
            self.weights += step

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / self.scale).astype(np.float32) @ self.weights[:-1] + self.weights[-1]


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding",
            sample: int = 8192, part_size: int = 2000) -> DataFrame:
    """The ``k`` nearest found for each row that ``is_query`` holds for:
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner product in
    double precision; ties go to the smaller id.

    All rows but the query itself are candidates. Rows that aren't ``usable``,
    have a null id or another length than most vectors take no part. At most
    about ``sample`` vectors are fetched to learn the partitions; all rows are
    put into them. How many partitions a query visits is what the sample's
    neighbours need. Equal vectors are compared once, by their smallest ids.
    """
    given = vectors.where(usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark, id_type = vectors.sparkSession, given.schema["id"].dataType.simpleString()
    result = f"query_id {id_type}, rank int, {id} {id_type}, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    given = given.where(F.size("vector") == sizes["n"])
    by_id = W.partitionBy("vector").orderBy("id")
    distinct = written(
        given.withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    n = distinct.count()
    chosen = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(n)) < sample).select("vector").toArrow()["vector"]
    rows = _matrix(chosen) if len(chosen) else np.ones((1, sizes["n"]))
    rows = rows[np.lexsort(rows.T)]
    router = Router(rows, parts=min(max(1, n // part_size), max(1, len(rows) // 32)))
    shared = spark.sparkContext.broadcast(router)

    def routed(probes: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    best = np.argsort(-shared.value.scores(_matrix(batch["vector"])), axis=1, kind="stable")[:, :probes]
                    yield batch.append_column("parts", pa.FixedSizeListArray.from_arrays(
                        pa.array(best.ravel().astype(np.int32)), best.shape[1]).cast(pa.list_(pa.int32())))
        return route

    def with_parts(df: DataFrame, probes: int) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return df.mapInArrow(routed(probes), f"{fields}, parts array<int>")

    placed = with_parts(distinct, 1).withColumn("part", F.col("parts")[0]).drop("parts")
    placed = written(placed, "placed-vectors")
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    candidates = placed.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")))
    asked = with_parts(given.where("asks").select("id", "vector"), router.probes).select(
        "id", "vector", F.explode("parts").alias("part")).join(blocks, "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def compare(queries: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(held):
            vectors, ids = _matrix(held["vector"]).astype(float), held["ids"].to_pylist()
            asking, names = _matrix(queries["vector"]).astype(float), queries["id"].to_pylist()
            # More than two sums of the same products, added in different orders, can differ by.
            slack = 4 * vectors.shape[1] * np.finfo(float).eps * np.sqrt((vectors**2).sum(axis=1).max())
            for i in range(0, len(asking), 256):
                rough = asking[i : i + 256] @ vectors.T
                last = max(0, len(vectors) - k - 1)  # the query's own vector may be one of the best
                least = np.partition(rough, last, axis=1)[:, last]
                for name, query, scores, border in zip(names[i : i + 256], asking[i : i + 256], rough, least, strict=True):
                    near = np.flatnonzero(scores >= border - slack * np.sqrt(query @ query))
                    # Summed alike for every pair, so that equal products are equal.
                    exact = (vectors[near] * query).sum(axis=1)
                    rows = heapq.nsmallest(k, ((-s, x) for s, j in zip(exact, near, strict=True) for x in ids[j] if x != name))
                    found += [(name, x, -s) for s, x in rows]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (queries["id"].type, queries["id"].type, pa.float64()), strict=True)],
                        ["query_id", "id", "score"])

    found = asked.select("part", "block", "id", "vector").groupBy("part", "block").cogroup(
        candidates.select("part", "block", "ids", "vector").groupBy("part", "block")
    ).applyInArrow(compare, f"query_id {id_type}, id {id_type}, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
