"""Shards of equal row counts on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tenantlake.llm.storage import written

TICKS = 1 << 14  # places on the ring


def _place(*key) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(TICKS))


def assign_shards(rows: DataFrame, key: str, n_shards: int, n_virtual: int = 64) -> DataFrame:
    """``rows`` with ``shard`` (0 up to ``n_shards``), ``slot`` (the row's place
    in its shard, gapless from 0) and ``moved`` (not in its own arc's shard).

    Every shard has ``n_virtual`` points on a ring, and a key belongs to the
    next point clockwise. No shard takes more than its share, counts being at
    most one apart: where a shard is full, the keys beyond its share continue
    clockwise to the next shard that has room. A shard's share is dealt over
    its arcs in proportion to their keys, so only the keys that some shard
    can't hold move at all.

    The flow of keys is settled on counts for each of 16,384 places of the
    ring, a table that doesn't grow with the data; the rows themselves are
    numbered within their place and look their shard up. ``key`` should be
    near unique; null keys share one place. Equal keys may part. An empty
    table gives an empty result.
    """
    kinds = [f.dataType.simpleString() for f in rows.schema]
    # Spark hashes no maps or variants, but their text.
    whole = F.xxhash64(*[rows[c].cast("string") if "map<" in kind or "variant" in kind else rows[c]
                         for c, kind in zip(rows.columns, kinds, strict=True)])
    given = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.col(key).alias("key"), whole.alias("whole"))
    placed = given.select("row", "whole", _place("key").alias("tick"), F.xxhash64("key", F.lit(1)).alias("order"))
    counts = rows.select(_place(key).alias("tick")).groupBy("tick").agg(F.count("*").alias("n"))
    plan = written(_flow(rows.sparkSession, counts, n_shards, n_virtual), "shard-plan")
    numbered = placed.withColumn(
        "rank", F.row_number().over(W.partitionBy("tick").orderBy("order", "whole")) - 1
    )
    part = F.filter("parts", lambda p: (p["low"] <= F.col("rank")) & (F.col("rank") < p["high"]))[0]
    found = numbered.join(plan, "tick").withColumn("part", part)
    return found.select(
        "row.*", F.col("part.shard").cast("int").alias("shard"),
        (F.col("part.slot") + F.col("rank") - F.col("part.low")).alias("slot"),
        (F.col("part.shard") != F.col("own")).alias("moved"),
    )


def _flow(spark, counts: DataFrame, n_shards: int, n_virtual: int) -> DataFrame:
    """For each place that has keys: its ``own`` shard and ``parts``, runs of its
    rows with the shard that takes them and their first slot there."""
    points = (
        spark.range(n_shards * n_virtual)
        .select(F.floor(F.col("id") / n_virtual).alias("shard"), F.pmod("id", F.lit(n_virtual)).alias("number"))
        # A point's place depends on its own shard and number alone, so that it stays when shards are added.
        .select("shard", _place("shard", "number", F.lit("point")).alias("tick"))
        .groupBy("tick").agg(F.min("shard").alias("point"))
    )
    # One point for each shard wherever it fell, so that no shard lacks a place.
    ring = W.orderBy("tick")
    owned = (
        counts.join(points, "tick", "full")
        .select("tick", F.coalesce("n", F.lit(0)).alias("n"), "point")
        .withColumn("next", F.first("point", True).over(ring.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("own", F.coalesce("next", F.first("point", True).over(ring.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))))
    )
    # Shards whose points all fell on others' places hold an empty place past the ring's end.
    spare = spark.range(n_shards).select(
        (F.col("id") + TICKS).alias("tick"), F.lit(0).cast("long").alias("n"), F.col("id").alias("own")
    )
    places = owned.select("tick", "n", "own").union(spare)

    # A shard's share over its places, in proportion to their keys.
    shard, before = W.partitionBy("own"), W.partitionBy("own").orderBy("tick").rowsBetween(W.unboundedPreceding, 0)
    everything = W.partitionBy()
    total = F.sum("n").over(everything)
    share = F.floor(total / n_shards) + (F.col("own") < F.pmod(total, F.lit(n_shards))).cast("long")
    dealt = (
        places.withColumn("share", share).withColumn("load", F.sum("n").over(shard))
        .withColumn("sum", F.sum("n").over(before))
        # Exact whole numbers: share * sum may pass 64 bits.
        .withColumn("upto", F.when(F.col("load") == 0, F.when(F.col("tick") >= TICKS, F.col("share")).otherwise(0)).otherwise(
            F.floor(F.col("share").cast("decimal(19,0)") * F.col("sum").cast("decimal(19,0)") / F.col("load")).cast("long")))
        .withColumn("room", F.col("upto") - F.coalesce(F.lag("upto").over(W.partitionBy("own").orderBy("tick")), F.lit(0)))
        .withColumn("stay", F.least("n", "room"))
    )
    # Going round from where the keys on the way are fewest, room never comes
    # before the keys that fill it: the k-th key on its way takes the k-th free room.
    surplus = F.sum(F.col("n") - F.col("room")).over(W.orderBy("tick").rowsBetween(W.unboundedPreceding, 0))
    turned = (
        dealt.withColumn("surplus", surplus)
        .withColumn("start", F.min(F.struct("surplus", "tick")).over(everything)["tick"])
        .withColumn("turn", F.struct((F.col("tick") <= F.col("start")).alias("later"), F.col("tick").alias("tick")))
    )
    way = W.orderBy("turn").rowsBetween(W.unboundedPreceding, 0)
    turned = (
        turned.withColumn("leaving", F.sum(F.col("n") - F.col("stay")).over(way))
        .withColumn("free", F.sum(F.col("room") - F.col("stay")).over(way))
    )
    leaving = turned.where("n > stay").select(
        (F.col("leaving") - F.col("n") + F.col("stay")).alias("at"), "tick", "stay", F.lit(None).cast("long").alias("shard"))
    free = turned.where("room > stay").select(
        (F.col("free") - F.col("room") + F.col("stay")).alias("at"), F.lit(None).cast("long").alias("tick"),
        F.lit(None).cast("long").alias("stay"), F.col("own").alias("shard"))
    borders = leaving.union(free).groupBy("at").agg(
        F.max(F.struct(F.col("tick").isNotNull().alias("set"), "tick", "stay", "at")).alias("from"), F.max("shard").alias("shard"))
    so_far = W.orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    moved = (
        borders.withColumn("from", F.last(F.when(F.col("from.set"), F.col("from")), True).over(so_far))
        .withColumn("shard", F.last("shard", True).over(so_far))
        .withColumn("end", F.coalesce(F.lead("at").over(W.orderBy("at")), F.lit(2**62)))
        .select(F.col("from.tick").alias("tick"), (F.col("from.stay") + F.col("at") - F.col("from.at")).alias("low"),
                (F.col("from.stay") + F.col("end") - F.col("from.at")).alias("high"), "shard")
    )
    sizes = turned.select("tick", "n", "own")
    parts = (
        turned.where("stay > 0").select("tick", F.lit(0).cast("long").alias("low"), F.col("stay").alias("high"), F.col("own").alias("shard"))
        .union(moved.join(sizes.select("tick", "n"), "tick").select("tick", "low", F.least("high", "n").alias("high"), "shard"))
        .where("high > low")
    )
    in_shard = W.partitionBy("shard").orderBy("tick", "low").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("slot", F.coalesce(F.sum(F.col("high") - F.col("low")).over(in_shard), F.lit(0)))
    return parts.groupBy("tick").agg(F.collect_list(F.struct("low", "high", "shard", "slot")).alias("parts")).join(
        sizes.select("tick", "own"), "tick")
