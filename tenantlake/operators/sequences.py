"""Ordered scans over per-key sequences that stay parallel under hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends all of a key's rows to one
task, so one key holding a third of a table would stall the job. Here the rows are
sorted over the whole cluster by key and position and cut into ranges of about
equal size, so a key, and even its busiest hour, spreads over as many tasks as it
has rows for. This is a parallel prefix scan:

1. every task streams through its range once, keeping only the last row's results;
2. the last row of each range tells what the next one has to add, which matters
   only to the key that a border cuts in two. There is one such row for each range,
   however many rows or keys there are, so joining it back shuffles nothing.

Rows are read once and shuffled once for each scan. They are written to the shared
folder between the two steps, so that both see the same ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from .lineage import stored


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    lags: Mapping[str, str] | None = None,
    leads: Mapping[str, str] | None = None,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    lasts_before: Mapping[str, Column] | None = None,
    runs: Mapping[str, str] | None = None,
) -> DataFrame:
    """``df`` with columns that depend on a row's place in its key's sequence.

    Rows of a key are taken in the order of the columns ``order`` (ascending),
    which must tell them apart. Key columns must not be NULL. Each mapping goes
    from an output column to its source:

    * ``lags``  -- a column's value in the previous row of the key;
    * ``leads`` -- a column's value in the next row of the key;
    * ``sums``  -- running sum of a whole number, the row's own included;
    * ``lasts`` -- last non-null value of an expression, the row's own included;
    * ``lasts_before`` -- last non-null value of an expression before the row;
    * ``runs``  -- how many rows in a row, up to this one, have the same value in
      a column (which must not be NULL).
    """
    lags, leads, runs = dict(lags or {}), dict(leads or {}), dict(runs or {})
    keys, order = list(keys), list(order)
    before = dict(lasts_before or {})
    sums = {out: source.cast("long") for out, source in (sums or {}).items()}
    lasts = {**(lasts or {}), **before}
    rows = df.withColumns({**sums, **lasts}) if sums or lasts else df
    sums, lasts = list(sums), list(lasts)
    rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)

    kinds = {f.name: f.dataType for f in rows.schema}
    results = {**{out: kinds[source] for out, source in (*lags.items(), *leads.items())}, **dict.fromkeys(runs, LongType())}
    prior = {out: f"_upto_{out}" for out in before}  # what the next range needs of a result that leaves out its own row
    results |= {name: kinds[out] for out, name in prior.items()}
    schema = StructType([f for f in rows.schema if f.name not in results]
                        + [StructField(out, kind) for out, kind in results.items()]
                        + [StructField("_range", IntegerType()), StructField("_row", LongType()), StructField("_end", BooleanType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n_rows, here = None, 0, TaskContext.get().partitionId()
        for batch, following in _with_next(batches):
            n = len(batch)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            at = np.arange(n)
            new = _changes(columns, last, keys)
            start = np.maximum.accumulate(np.where(new, at, -1))  # -1: the key began in an earlier batch
            out = dict(columns)
            for name in sums:
                total = np.r_[0, np.cumsum(pc.fill_null(columns[name], 0).to_numpy())]
                total = total[1:] - total[np.maximum(start, 0)]
                out[name] = pa.array(total + np.where(start < 0, last[name][0].as_py() if last else 0, 0))
            for name in lasts:
                found = np.maximum.accumulate(np.where(columns[name].is_valid(), at, -1))
                out[name] = _taken(last, prior.get(name, name), columns[name], found + 1, (start >= 0) & (found < start))
            for name, kept in prior.items():
                out[kept] = out[name]
                out[name] = _taken(last, kept, out[name], at, new)
            for name, source in lags.items():
                out[name] = _taken(last, source, columns[source], at, new)
            for name, source in runs.items():
                begins = np.maximum.accumulate(np.where(new | _changes(columns, last, [source]), at, -1))
                out[name] = pa.array(at - begins + np.where(begins < 0, last[name][0].as_py() if last else 0, 1))
            after = None if following is None else dict(zip(following.schema.names, following.columns, strict=True))
            tail = {c: columns[c].slice(n - 1) for c in keys}
            ends = np.r_[new[1:], True if after is None else _changes({c: after[c].slice(0, 1) for c in keys}, tail, keys)]
            for name, source in leads.items():
                next_one = columns[source].slice(0, 0) if after is None else after[source].slice(0, 1)
                out[name] = pa.concat_arrays([columns[source], next_one]).take(pa.array(at + 1, mask=ends))
            out |= {"_range": pa.array(np.full(n, here, np.int32)), "_row": pa.array(n_rows + at + 1),
                    "_end": pa.array((at == n - 1) & (after is None))}
            n_rows += n
            # Sources of lags keep their own values; results of the last row are carried on.
            last = {c: x.slice(n - 1) for c, x in {**columns, **{c: out[c] for c in (*sums, *lasts, *prior.values(), *runs)}}.items()}
            yield pa.RecordBatch.from_arrays([out[c] for c in schema.names], schema.names)

    scanned = stored(rows.mapInArrow(scan, schema), "ordered-scan")

    # What each range takes over from those before it, for the key that it begins with.
    edges = scanned.where((F.col("_row") == 1) | F.col("_end"))
    ranges, seen = Window.orderBy("_range"), Window.partitionBy(*keys).orderBy("_range")
    tails = edges.where("_end").withColumn("_next", F.lead("_range").over(ranges))
    carried = [F.sum(c).over(seen).alias(f"_c_{c}") for c in sums]
    carried += [F.last(prior.get(c, c), ignorenulls=True).over(seen).alias(f"_c_{c}") for c in lasts]
    carried += [F.col(source).alias(f"_c_{out}") for out, source in lags.items()]
    for out, source in runs.items():
        goes_on = (F.col(out) == F.col("_row")) & (F.lag(source).over(seen) == F.col(source))
        tails = tails.withColumn(f"_new_{out}", F.when(goes_on, 0).otherwise(1))
        tails = tails.withColumn(f"_new_{out}", F.sum(f"_new_{out}").over(seen))
        whole = Window.partitionBy(*keys, f"_new_{out}").orderBy("_range")
        carried += [F.sum(out).over(whole).alias(f"_c_{out}"), F.col(source).alias(f"_s_{out}")]
    found = scanned.join(F.broadcast(tails.select(*keys, F.col("_next").alias("_range"), *carried)), [*keys, "_range"], "left")
    if leads:
        heads = edges.where("_row = 1").select(*keys, F.lag("_range").over(ranges).alias("_range"), F.lit(True).alias("_end"),
                                               *[F.col(source).alias(f"_c_{out}") for out, source in leads.items()])
        found = found.join(F.broadcast(heads), [*keys, "_range", "_end"], "left")

    own = lambda c: F.col(f"_c_{c}")
    whole = {out: F.col(out) + F.coalesce(own(out), F.lit(0)) for out in sums}
    whole |= {out: F.coalesce(out, own(out)) for out in lasts}
    whole |= {out: F.when(F.col("_row") == 1, own(out)).otherwise(F.col(out)) for out in lags}
    whole |= {out: F.when(F.col("_end"), own(out)).otherwise(F.col(out)) for out in leads}
    whole |= {out: F.col(out) + F.when((F.col(out) == F.col("_row")) & (F.col(f"_s_{out}") == F.col(source)), own(out)).otherwise(0)
              for out, source in runs.items()}
    return found.select(*[c for c in df.columns if c not in whole], *[value.alias(out) for out, value in whole.items()])


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch | None]]:
    """Each batch that has rows, with the one after it."""
    held = None
    for batch in batches:
        if len(batch):
            if held is not None:
                yield held, batch
            held = batch
    if held is not None:
        yield held, None


def _changes(columns: dict[str, pa.Array], last: dict[str, pa.Array] | None, names: Sequence[str]) -> np.ndarray:
    """Whether each row differs in ``names`` from the one before it."""
    changes = np.zeros(len(columns[names[0]]), bool)
    for name in names:
        values = columns[name]
        changes[1:] |= pc.not_equal(values.slice(1), values.slice(0, len(values) - 1)).to_numpy(zero_copy_only=False)
        changes[0] |= last is None or last[name][0].as_py() != values[0].as_py()
    return changes


def _taken(last: dict[str, pa.Array] | None, name: str, values: pa.Array, at: np.ndarray, none: np.ndarray) -> pa.Array:
    """``values`` at the places ``at``, counted from 1, where 0 is the last row of
    the batch before; null where ``none``."""
    first = pa.nulls(1, values.type) if last is None else last[name]
    return pa.concat_arrays([first, values]).take(pa.array(at, mask=none))
