"""Approximate reports stay within their allowed error of exact answers."""

import math
import os

import numpy as np
import pandas as pd

from tenantlake.plans import health_reports, traffic_reports


def _rank_ok(values, v, q):
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = np.nonzero(values == v)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_probe_latency_quantiles_ranks(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "probes.parquet")).dropna(subset=["latency_ms"])
    df["day"] = df["ts"].dt.tz_convert("UTC").dt.date
    groups = {k: g["latency_ms"].to_numpy() for k, g in df.groupby(["profile", "day"])}
    rows = health_reports.probe_latency_quantiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.profile, r.day)]
        assert r.n == len(values)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(values, getattr(r, col), q)


def test_request_latency_quantiles_ranks(spark, sf001):
    rows = traffic_reports.request_latency_quantiles(spark, sf001).collect()
    classified = {r.request_id: r.route for r in traffic_reports.classify_requests(spark, sf001).collect()}
    df = pd.read_parquet(os.path.join(sf001, "proxy_requests.parquet"))
    df["route"] = df["request_id"].map(classified)
    df["day"] = df["ts"].dt.tz_convert("UTC").dt.date
    groups = {k: g["latency_ms"].to_numpy() for k, g in df.groupby(["route", "day"])}
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.route, r.day)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p99, 0.99)
