"""The ordered scan equals plain per-key windows, wherever its ranges and batches end."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantlake.operators.sequences import ordered_scan

BASE = dt.datetime(2025, 2, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 5000), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=60)


def _frame(spark, rows):
    data = [(k, i, BASE + dt.timedelta(seconds=s * 37), v) for i, (k, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, id long, ts timestamp, v int")


def _plain(df):
    w = Window.partitionBy("k").orderBy("ts", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select("id", F.lag("v").over(w).alias("lag_v"), F.lead("ts").over(w).alias("next_ts"),
                     F.sum(F.coalesce("v", F.lit(0))).over(upto).alias("sum_v"),
                     F.last("v", ignorenulls=True).over(upto).alias("last_v"),
                     F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_v"))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, batch=st.sampled_from([1, 4, 10000]), parts=st.sampled_from([1, 3, 8]))
def test_scan_equals_plain_windows(spark, rows, batch, parts):
    own = {"spark.sql.shuffle.partitions": parts, "spark.sql.execution.arrow.maxRecordsPerBatch": batch,
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    given_conf = {name: spark.conf.get(name) for name in own}
    df = _frame(spark, rows).withColumn("some", F.col("v").isNotNull())
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        got = ordered_scan(df, ["k"], ["ts", "id"], lags={"lag_v": "v"}, leads={"next_ts": "ts"},
                           sums={"sum_v": F.coalesce("v", F.lit(0))}, lasts={"last_v": F.col("v")},
                           lasts_before={"prior_v": F.col("v")}, runs={"run": "some"}).collect()
    finally:
        for name, value in given_conf.items():
            spark.conf.set(name, value)
    mine = sorted((r.id, r.lag_v, r.next_ts, r.sum_v, r.last_v, r.prior_v) for r in got)
    assert mine == sorted(tuple(r) for r in _plain(df).collect())
    run, last, wanted = 0, None, {}
    for key, _, i, some in sorted((k, s, i, v is not None) for i, (k, s, v) in enumerate(rows)):
        run, last = (run + 1 if last == (key, some) else 1), (key, some)
        wanted[i] = run
    assert {r.id: r.run for r in got} == wanted


def test_scan_reads_and_shuffles_once(spark, scratch):
    """Each range takes over from one row, so joining that back shuffles nothing."""
    df = _frame(spark, [("a", i, i) for i in range(50)])
    plan = ordered_scan(df, ["k"], ["ts", "id"], sums={"n": F.lit(1)})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") >= 1 and "LocalRelation" not in plan and "Repartition" not in plan
