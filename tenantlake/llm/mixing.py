"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tenantlake.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
UNIT = ["source", "id", "size", "digest"]
GROUP = 20_000  # documents rounded together in one group; groups of a tree node


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and
    ``size``.

    Sources in code point order, null last, take ``weights`` in turn. Together
    the targets are ``share`` times all sizes. None is above ``most`` times its
    source's size: what is beyond goes to the other sources by weight. (That
    ends where every source has either its limit or a common amount per
    weight, which one pass over the sources, ordered by limit per weight,
    finds.)
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int") + 1)
    limits = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full, rest = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    levels = limits.withColumn("level", F.when(
        level * F.col("weight") <= F.col("limit"), F.struct(F.row_number().over(order).alias("at"), level.alias("level"))))
    common = F.coalesce(F.min("level").over(W.partitionBy())["level"], F.lit(math.inf))
    return levels.select("source", "source_size", F.least("limit", common * F.col("weight")).alias("target"))


def mix(documents: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
        id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: ``source``, ``id``, ``size`` in
    words, ``digest`` of the text, ``rows`` (rows equal in all these, each of
    which is taken ``copies`` times), ``source_size``, ``target`` and ``copies``.

    A source's target over its size is the number of copies of each of its
    documents. The whole part holds for all of them. The fractional parts are
    rounded in pairs: words move at random from one document to the other
    until one of the two has a whole number of copies, so that the source's
    words stay exactly as they were and every document keeps its expected
    number. Groups of documents are rounded in parallel, each leaving one
    document at most; those are rounded among themselves, and so on up to a
    single one for each source. That one goes to the nearer whole number, and
    smaller documents of the last group make up for the words this adds or
    takes, so that a source is off its target by less than half a document.

    Null texts have no words. Documents without words are taken as often as
    the whole part says. The same input and ``seed`` give the same mix.
    """
    units = (
        documents.select(F.col(source).alias("source"), F.col(id).alias("id"),
                         F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                         F.xxhash64(text).alias("digest"))
        .groupBy(*UNIT).agg(F.count("*").alias("rows"))
    )
    units = written(units, "mix-units")
    targets = written(source_targets(
        units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, math.ceil(largest / GROUP))
    open_ = (
        units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("u.*", "source_size", "target", copies.alias("exact"))
        .withColumn("copies", F.floor("exact")).withColumn("part", F.col("exact") - F.col("copies")).drop("exact")
        .withColumn("group", F.pmod(F.xxhash64("id", "digest"), F.lit(groups)))
    )
    settled = None
    while True:
        last = groups == 1
        done = written(
            open_.groupBy("source", "group").applyInArrow(_rounding(seed, last), open_.schema), "mix-rounded")
        whole = done.where("part = 0")
        settled = whole if settled is None else settled.union(whole)
        if last:
            return settled.drop("part", "group")
        groups = math.ceil(groups / GROUP)
        open_ = done.where("part > 0").withColumn("group", F.pmod("group", F.lit(groups)))


def _rounding(seed: int, last: bool):
    def rounded(table: pa.Table) -> pa.Table:
        # Large documents first: they are settled while others can still balance them.
        table = table.sort_by([("size", "descending"), ("id", "ascending"), ("digest", "ascending")])
        words = np.multiply(table["size"].to_numpy(), table["rows"].to_numpy()).astype(float)
        part, copies = table["part"].to_numpy().copy(), table["copies"].to_numpy().copy()
        part[words == 0] = 0
        rounded_down, open_ = copies.copy(), part > 0
        group = table["group"][0].as_py()
        chance = np.random.default_rng([seed, group, table["digest"][0].as_py() % 2**32]).random(len(part))
        i = -1
        for j in np.flatnonzero(part > 0):
            if i >= 0:
                up = min(words[i] * (1 - part[i]), words[j] * part[j])  # words that i can take from j
                down = min(words[i] * part[i], words[j] * (1 - part[j]))
                moved = up if chance[j] * (up + down) < down else -down
                for k, by in ((i, moved), (j, -moved)):
                    part[k] += by / words[k]
                    if min(part[k], 1 - part[k]) < 1e-9:
                        copies[k] += round(part[k])
                        part[k] = 0
            i = j if i < 0 or part[i] == 0 else i
            if part[i] == 0:
                i = -1
        if last and i >= 0:
            up = part[i] >= 0.5
            left, copies[i], part[i] = words[i] * (part[i] - up), copies[i] + up, 0
            # Words still missing (or too many): other documents, large ones first, go the other way.
            for k in np.flatnonzero(open_ & (np.arange(len(words)) != i)):
                if words[k] < 2 * abs(left) and (copies[k] > rounded_down[k]) == (left < 0):
                    copies[k] += np.sign(left)
                    left -= np.sign(left) * words[k]
        for name, values in (("part", part), ("copies", copies)):
            at = table.schema.get_field_index(name)
            table = table.set_column(at, table.schema.field(at), pa.array(values, table.schema.field(at).type))
        return table

    return rounded


def mixed_documents(documents: DataFrame, weights: list[float], **options) -> DataFrame:
    """The rows of ``documents`` that a mix takes, each as often as it does."""
    id, source, text = (options.get(k, d) for k, d in (("id", "doc_id"), ("source", "source"), ("text", "text")))
    taken = mix(documents, weights, **options).where("copies > 0").select(
        F.struct(F.col("source"), F.col("id"), F.col("digest")).alias("unit"), "copies")
    given = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("row"),
        F.struct(F.col(source).alias("source"), F.col(id).alias("id"), F.xxhash64(text).alias("digest")).alias("unit"))
    return (
        given.join(taken, "unit").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
