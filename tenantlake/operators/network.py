"""Route tables and ingress rules applied to network flow records.

A handful of routes and rules compiles into the expressions of the scan's own
stage, without a join or a shuffle. Larger route tables are joined by equality,
larger rule sets are looked up in an index. Overlapping rules never repeat a flow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ipv4 import in_cidr, ipv4_to_long, is_ipv4, parse_cidr
from ..functions.timecols import utc_day
from .rule_index import RuleIndex

# Route tables: (route table, CIDR, target).
ROUTES = [
    ("peered", "10.0.0.0/16", "local"),
    ("peered", "20.0.0.0/16", "peering"),
    ("peered", "0.0.0.0/0", "nat"),
    ("private", "10.0.0.0/16", "local"),
    ("private", "0.0.0.0/0", "nat"),
]

# Ingress rules: (group, protocol, from port, to port, source CIDR, source group).
INGRESS_RULES = [
    ("logs", "tcp", 9200, 9200, "0.0.0.0/0", None),
    ("logs", "tcp", 9300, 9300, "0.0.0.0/0", None),
    ("logs", "tcp", 24224, 24224, "0.0.0.0/0", None),
    ("logs", "tcp", 22, 22, "0.0.0.0/0", None),
    ("records", "tcp", 22, 22, None, "bastion"),
    ("records", "tcp", 8200, 8200, "10.0.0.0/16", None),
    ("records", "tcp", 0, 65535, "10.0.0.0/16", None),
]

ANY_PROTOCOL = "-1"

# Up to so many routes or rules become part of the query's expressions; more
# routes are joined as a table, more rules are put into an index.
COMPILED = 50


def _compiled_route(flows: DataFrame, routes: list) -> DataFrame:
    table, address = F.col("route_table"), ipv4_to_long(F.col("dst_ip"))
    route = F.when(F.lit(False), F.struct(F.lit("").alias("cidr"), F.lit("").alias("target")))
    for name, block, hop in sorted(routes, key=lambda r: -parse_cidr(r[1])[1]):
        route = route.when((table == name) & in_cidr(address, block),
                           F.struct(F.lit(block).alias("cidr"), F.lit(hop).alias("target")))
    return flows.withColumn("_route", route)


def _joined_route(flows: DataFrame, routes: list) -> DataFrame:
    """One join by equality per prefix length in use, of which there are at most 33."""
    by_length: dict[int, dict] = {}
    for name, block, hop in routes:
        network, length = parse_cidr(block)
        by_length.setdefault(length, {}).setdefault((name, network >> (32 - length)), (block, hop))
    rows = flows.withColumn("_address", ipv4_to_long(F.col("dst_ip")))
    found = []
    for length, entries in sorted(by_length.items(), reverse=True):
        name = f"_route_{length}"
        table = flows.sparkSession.createDataFrame(
            [(t, network, route) for (t, network), route in entries.items()],
            f"_table string, _network long, {name} struct<cidr:string,target:string>")
        rows = rows.join(table, (F.col("route_table") == F.col("_table"))
                         & (F.shiftright("_address", 32 - length) == F.col("_network")), "left").drop("_table", "_network")
        found.append(name)
    return rows.withColumn("_route", F.coalesce(*found)).drop("_address", *found)


def with_route(flows: DataFrame, routes=ROUTES) -> DataFrame:
    """``flows`` with ``_route``, the cidr and target of the longest route of the
    flow's table that holds its destination; NULL when none does."""
    routes = list(routes)
    return (_compiled_route if len(routes) <= COMPILED else _joined_route)(flows, routes)


def route_lookup(flows: DataFrame, routes=ROUTES) -> DataFrame:
    """Longest-prefix route of each flow's destination in its route table."""
    return with_route(flows, routes).select(
        "flow_id", "route_table", "dst_ip", is_ipv4(F.col("dst_ip")).alias("valid_ip"), "_route.cidr", "_route.target")


def _compiled_rule_count(flows: DataFrame, rules: list) -> DataFrame:
    source, count = ipv4_to_long(F.col("src_ip")), F.lit(0)
    for group, protocol, low, high, block, source_group in rules:
        protocol_ok = F.lit(True) if protocol == ANY_PROTOCOL else (F.col("protocol") == protocol)
        from_ok = F.lit(False)
        if block is not None:
            from_ok = from_ok | in_cidr(source, block)
        if source_group is not None:
            from_ok = from_ok | F.coalesce(F.col("source_group") == source_group, F.lit(False))
        matches = (F.col("group_id") == group) & protocol_ok & F.col("port").between(low, high) & from_ok
        count = count + F.when(matches, 1).otherwise(0)
    return flows.withColumn("n_rules", count)


def _indexed_rule_count(flows: DataFrame, rules: list) -> DataFrame:
    """Flows look their rules up in an index that each executor gets once.

    A rule with both a block and a source group counts once for a flow that
    meets both.
    """
    keys: dict[tuple, int] = {}
    by_block, by_group, by_both = [], [], []
    for group, protocol, low, high, block, source_group in rules:
        if block is not None:
            network, length = parse_cidr(block)
            first = network >> (32 - length) << (32 - length)
            held = (first, first + (1 << (32 - length)) - 1)
            by_block.append((keys.setdefault((group, protocol, None), len(keys)), low, high, *held))
        if source_group is not None:
            key = keys.setdefault((group, protocol, source_group), len(keys))
            by_group.append((key, low, high, 0, 0))
            if block is not None:
                by_both.append((key, low, high, *held))
    indexes = [RuleIndex(*np.array(x, np.int64).reshape(-1, 5).T) for x in (by_block, by_group, by_both)]
    shared = flows.sparkSession.sparkContext.broadcast((keys, indexes))

    @F.pandas_udf("int")
    def matching(group: pd.Series, protocol: pd.Series, port: pd.Series, source: pd.Series, source_group: pd.Series) -> pd.Series:
        keys, (block_index, group_index, both_index) = shared.value
        ports, addresses = port.fillna(0).to_numpy(np.int64), source.fillna(0).to_numpy(np.int64)
        has_port, has_address = port.notna().to_numpy(), source.notna().to_numpy()

        def key_of(protocols, source_groups, usable):
            found = [keys.get(x, -1) for x in zip(group, protocols, source_groups, strict=True)]
            return np.where(usable, np.array(found, np.int64), -1)

        n, nothing = np.zeros(len(group), np.int64), [None] * len(group)
        named = source_group.notna().to_numpy()
        other = (protocol != ANY_PROTOCOL).to_numpy()
        for protocols, usable in ((protocol, has_port & other), ([ANY_PROTOCOL] * len(group), has_port)):
            n += block_index.count(key_of(protocols, nothing, usable & has_address), ports, addresses)
            of_group = key_of(protocols, source_group, usable & named)
            n += group_index.count(of_group, ports, np.zeros_like(addresses))
            n -= both_index.count(np.where(has_address, of_group, -1), ports, addresses)
        return pd.Series(n)

    return flows.withColumn("n_rules", matching(
        "group_id", "protocol", F.col("port").cast("long"), ipv4_to_long(F.col("src_ip")), "source_group"))


def with_rule_count(flows: DataFrame, rules=INGRESS_RULES) -> DataFrame:
    """``flows`` with ``n_rules``, the number of its group's ingress rules that match."""
    rules = list(rules)
    return (_compiled_rule_count if len(rules) <= COMPILED else _indexed_rule_count)(flows, rules)


def ingress_check(flows: DataFrame, rules=INGRESS_RULES) -> DataFrame:
    """Whether any ingress rule of the flow's group allows it."""
    return with_rule_count(flows, rules).select(
        "flow_id", "group_id", (F.col("n_rules") > 0).alias("allowed"), "n_rules")


def flow_verdicts(flows: DataFrame, routes=ROUTES, rules=INGRESS_RULES) -> DataFrame:
    """Daily flows and bytes per route target and ingress verdict."""
    return (
        with_rule_count(with_route(flows, routes), rules)
        .select(utc_day(F.col("ts")).alias("day"), F.coalesce("_route.target", F.lit("none")).alias("target"),
                (F.col("n_rules") > 0).alias("allowed"), "bytes")
        .groupBy("day", "target", "allowed")
        .agg(F.count(F.lit(1)).alias("n_flows"), F.sum("bytes").alias("bytes"))
    )


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` destinations by bytes per route table and day.

    Bytes are summed per destination first (partial aggregation absorbs a hot
    destination), then ranked; Spark keeps only ``k`` rows per group on each
    partition before the ranking shuffle.
    """
    per_dst = (
        flows.groupBy("route_table", utc_day(F.col("ts")).alias("day"), "dst_ip")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_flows"))
    )
    w = Window.partitionBy("route_table", "day").orderBy(F.col("bytes").desc(), F.col("dst_ip"))
    return (
        per_dst.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("route_table", "day", "rank", "dst_ip", "bytes", "n_flows")
    )
