"""Streams over several micro-batches and a restart equal their batch forms."""

import os

import pytest
from pyspark.sql import functions as F

from tenantlake.operators import accounts as AC
from tenantlake.operators import access as A
from tenantlake.operators import health as H
from tenantlake.operators import logs as L
from tenantlake.sources.tables import read_table
from tenantlake.streaming import accounts as SA
from tenantlake.streaming import alerts
from tenantlake.streaming import health as SH
from tenantlake.streaming import logs as SL
from tenantlake.streaming.runtime import fan_out, latest_per_key, read_batches, read_stream, write_batch


def _land(df, folder, name, order, n_files, start=0, stop=None):
    """Write ``df`` in ``order`` as files ``start``..``stop`` of ``n_files``
    slices into ``folder/name.parquet/`` (a folder the stream watches)."""
    target = os.path.join(folder, f"{name}.parquet")
    ranked = df.withColumn("_slice", F.ntile(n_files).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for k in range(start, stop if stop is not None else n_files):
        part = ranked.filter(F.col("_slice") == k + 1).drop("_slice")
        part.coalesce(1).write.parquet(os.path.join(target, f"slice-{k:03d}"))
        # The file source watches one folder level; move the data file up.
        inner = os.path.join(target, f"slice-{k:03d}")
        for f in os.listdir(inner):
            if f.endswith(".parquet"):
                os.replace(os.path.join(inner, f), os.path.join(target, f"slice-{k:03d}.parquet"))


def _two_runs(spark, src, folder, name, order, run):
    """Land half the files, run, land the rest, run again on the same checkpoint."""
    _land(src, folder, name, order, 6, 0, 3)
    run(read_stream(spark, folder, name, max_files_per_trigger=1))
    _land(src, folder, name, order, 6, 3, 6)
    run(read_stream(spark, folder, name, max_files_per_trigger=1))


def test_log_streams_survive_restart(spark, sf001, scratch):
    logs = read_table(spark, sf001, "log_records")
    store, echo, ck = (os.path.join(scratch, p) for p in ("store", "echo", "ck"))
    vol_out, vol_ck = os.path.join(scratch, "vol"), os.path.join(scratch, "vol_ck")
    dd_out, dd_ck = os.path.join(scratch, "dd"), os.path.join(scratch, "dd_ck")

    def run(stream):
        SL.ingest_daily(stream, store, echo, ck)
        SL.stream_volume(stream, vol_out, vol_ck)
        SL.dedup_stream(stream, dd_out, dd_ck)

    _two_runs(spark, logs, os.path.join(scratch, "src"), "log_records", ["received_at", "record_id"], run)
    stored = SL.read_store(spark, store)
    assert stored.count() == logs.count()
    assert spark.read.text(echo).count() == logs.count()
    want = {(r.index_name, r.tag, r.n_records) for r in L.daily_log_volume(logs).collect()}
    got = latest_per_key(read_batches(spark, vol_out, SL.VOLUME_SCHEMA), ["window_start", "tag"])
    got = {("logs-" + r.window_start.strftime("%Y%m%d"), r.tag, r.n_records) for r in got.collect()}
    assert got == want
    dedup = read_batches(spark, dd_out, SL.DEDUP_SCHEMA)
    assert dedup.count() == dedup.select("record_id").distinct().count() == logs.select("record_id").distinct().count()
    best = L.one_per_record_id(logs).select("record_id", "received_at", "ts", "tag", "container", "record")
    assert dedup.drop("batch_id").exceptAll(best).count() == 0


def test_account_stream_equals_replay(spark, sf001, scratch):
    changes = read_table(spark, sf001, "account_changes")
    root, ck = os.path.join(scratch, "versions"), os.path.join(scratch, "ck")
    _two_runs(spark, changes, os.path.join(scratch, "src"), "account_changes", ["change_seq"],
              lambda s: SA.change_stream(s, root, ck))
    got = SA.current_table(spark, root).select(*AC.TABLE_COLUMNS)
    want = AC.replay(changes).select(*AC.TABLE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_health_stream_equals_batch_in_arrival_order(spark, sf001, scratch):
    probes = read_table(spark, sf001, "probes")
    out, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    _two_runs(spark, probes, os.path.join(scratch, "src"), "probes", ["probe_id"],
              lambda s: SH.health_stream(spark, s, out, ck))
    got = spark.read.parquet(out).select("target", "probe_id", "ts", "state")
    # Batch form in arrival order: order probes by probe_id instead of ts.
    arrival = probes.withColumn("ts_orig", F.col("ts")).withColumn(
        "ts", F.timestamp_micros(F.col("probe_id")))
    states = H.health_states(arrival, H.health_rules(spark))
    want = SH.batch_changes(states).join(probes.select("probe_id", F.col("ts").alias("t")), "probe_id").select(
        "target", "probe_id", F.col("t").alias("ts"), "state")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_a_stop_between_two_sinks_loses_and_repeats_nothing(spark, sf001, scratch):
    probes = read_table(spark, sf001, "probes")
    _land(probes, os.path.join(scratch, "src"), "probes", ["probe_id"], 3)
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    stops = [1]

    def fragile(rows, batch_id):
        if batch_id in stops:
            stops.remove(batch_id)
            raise OSError("stopped for this test")
        write_batch(rows, second, batch_id)

    def run():
        stream = read_stream(spark, os.path.join(scratch, "src"), "probes", max_files_per_trigger=1)
        fan_out(stream, [lambda rows, batch_id: write_batch(rows, first, batch_id), fragile], os.path.join(scratch, "ck"))

    with pytest.raises(Exception, match="stopped for this test"):
        run()
    run()
    for out in (first, second):
        stored = spark.read.parquet(out).drop("batch_id")
        assert stored.count() == probes.count() and stored.exceptAll(probes.select(*stored.columns)).count() == 0


def test_stateless_streams_equal_batch(spark, sf001, scratch):
    audit = read_table(spark, sf001, "audit_log")
    out, ck = os.path.join(scratch, "denied"), os.path.join(scratch, "ck")
    _two_runs(spark, audit, os.path.join(scratch, "src"), "audit_log", ["audit_id"],
              lambda s: alerts.denied_stream(s, out, ck))
    got = spark.read.parquet(out)
    want = A.denied_accesses(audit)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
