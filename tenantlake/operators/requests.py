"""Reverse-proxy request routing applied to the proxy's access log.

Routes: a regex route for discovered-data requests under an account, unit
and cluster, and prefix routes for the pub/sub API and everything else. The
regex route wins over prefixes; among prefixes the longest wins. Matching is
case-sensitive and ignores the query string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import utc_day, utc_hour
from .health import latency_quantiles

# The discovered-data route: account, unit and cluster id segments.
DISCOVERED_DATA = r"^/api/v1/resources/accounts/([^/]+)/ous/([^/]+)/clusters/([^/]+)/discovered-data\z"

# Routes: (name, kind, pattern, upgrades the connection).
REQUEST_ROUTES = [
    ("discovered_data", "regex", DISCOVERED_DATA, True),
    ("pubsub", "prefix", "/api/v1/pubsub", True),
    ("default", "prefix", "/", False),
]


def request_path(uri: Column) -> Column:
    """The part of the URI before the first ``?``."""
    return F.substring_index(uri, "?", 1)


def route_of(path: Column, routes=REQUEST_ROUTES) -> tuple[Column, Column]:
    """(route, upgrade) for ``path``: regex routes first, then longest prefix; a
    path that no route fits, such as ``*``, is served by the default."""
    ordered = [r for r in routes if r[1] == "regex"] + sorted(
        (r for r in routes if r[1] == "prefix"), key=lambda r: -len(r[2]))
    route = upgrade = None
    for name, kind, pattern, upgrades in ordered:
        cond = path.rlike(pattern) if kind == "regex" else path.startswith(pattern)
        route = (F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name)))
        upgrade = (F.when(cond, F.lit(upgrades)) if upgrade is None else upgrade.when(cond, F.lit(upgrades)))
    return route.otherwise("default"), upgrade.otherwise(False)


def classify_requests(requests: DataFrame, routes=REQUEST_ROUTES) -> DataFrame:
    """Route, upgrade flag and the account, unit and cluster ids of each request."""
    path = request_path(F.col("uri"))
    route, upgrade = route_of(path, routes)
    is_dd = path.rlike(DISCOVERED_DATA)
    ids = [F.when(is_dd, F.regexp_extract(path, DISCOVERED_DATA, i)).alias(n)
           for i, n in ((1, "account_id"), (2, "ou_id"), (3, "cluster_id"))]
    return requests.select("request_id", route.alias("route"), upgrade.alias("upgrade"), *ids)


def with_route(requests: DataFrame, routes=REQUEST_ROUTES) -> DataFrame:
    route, _ = route_of(request_path(F.col("uri")), routes)
    return requests.withColumn("route", route)


def route_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Hourly requests, server errors, bytes and mean latency per route."""
    return (
        with_route(requests)
        .groupBy("route", utc_hour(F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_requests"),
             F.count_if(F.col("status").between(500, 599)).alias("n_5xx"),
             F.sum("bytes_sent").alias("bytes"),
             F.avg("latency_ms").alias("mean_latency_ms"))
    )


def request_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Daily median and 99th percentile latency per route."""
    daily = with_route(requests).select("route", utc_day(F.col("ts")).alias("day"), "latency_ms")
    return latency_quantiles(daily, ["route", "day"], "latency_ms", {"p50": 0.5, "p99": 0.99})


def account_requests(requests: DataFrame) -> DataFrame:
    """Discovered-data requests with their account id."""
    path = request_path(F.col("uri"))
    return (
        requests.filter(path.rlike(DISCOVERED_DATA))
        .withColumn("account_id", F.regexp_extract(path, DISCOVERED_DATA, 1))
    )


def request_account_activity(requests: DataFrame, live_accounts: DataFrame) -> DataFrame:
    """Daily discovered-data requests and errors per account, with whether the
    account is live. The daily counts are aggregated first, so the join sees
    one row per account and day."""
    daily = (
        account_requests(requests)
        .groupBy("account_id", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_requests"),
             F.count_if(F.col("status") >= 400).alias("n_errors"))
    )
    live_ids = live_accounts.select("account_id").distinct().withColumn("live", F.lit(True))
    return (
        daily.join(live_ids, "account_id", "left")
        .select("account_id", "day", "n_requests", "n_errors",
                F.coalesce(F.col("live"), F.lit(False)).alias("live"))
    )
