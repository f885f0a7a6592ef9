"""Jobs over the proxy access log and the network flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import network as N
from ..operators import requests as R
from ..session import configure
from ..sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def classify_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route, upgrade flag and resource ids of every proxy request."""
    return R.classify_requests(_table(spark, base_dir, "proxy_requests"))


def route_hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume, errors, bytes and mean latency per proxy route."""
    return R.route_hourly_traffic(_table(spark, base_dir, "proxy_requests"))


def request_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily median and 99th percentile latency per proxy route."""
    return R.request_latency_quantiles(_table(spark, base_dir, "proxy_requests"))


def route_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest-prefix route of each flow's destination."""
    return N.route_lookup(_table(spark, base_dir, "flows"))


def ingress_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each flow is allowed by an ingress rule of its group."""
    return N.ingress_check(_table(spark, base_dir, "flows"))


def flow_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily traffic per route target and ingress verdict."""
    return N.flow_verdicts(_table(spark, base_dir, "flows"))


def top_talkers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten destinations by bytes per route table and day."""
    return N.top_talkers(_table(spark, base_dir, "flows"))


# Reference SQL (DuckDB) for the traffic reports, used by the tests. Routes
# and rules are joined as tables here, where the jobs compile them.

_ROUTE = """
CASE WHEN regexp_full_match(split_part(uri, '?', 1),
          '/api/v1/resources/accounts/[^/]+/ous/[^/]+/clusters/[^/]+/discovered-data') THEN 'discovered_data'
     WHEN starts_with(split_part(uri, '?', 1), '/api/v1/pubsub') THEN 'pubsub'
     WHEN starts_with(split_part(uri, '?', 1), '/') THEN 'default' END"""

CLASSIFY_REQUESTS_SQL = """
SELECT request_id, route, route IN ('discovered_data', 'pubsub') AS upgrade,
       CASE WHEN route = 'discovered_data' THEN split_part(path, '/', 6) END AS account_id,
       CASE WHEN route = 'discovered_data' THEN split_part(path, '/', 8) END AS ou_id,
       CASE WHEN route = 'discovered_data' THEN split_part(path, '/', 10) END AS cluster_id
FROM (SELECT request_id, split_part(uri, '?', 1) AS path, """ + _ROUTE + """ AS route FROM proxy_requests)
"""

ROUTE_HOURLY_TRAFFIC_SQL = """
SELECT """ + _ROUTE + """ AS route, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx, sum(bytes_sent) AS bytes,
       avg(latency_ms) AS mean_latency_ms
FROM proxy_requests GROUP BY 1, 2
"""

_FLOW_IPS = """
routes AS (SELECT * FROM (VALUES ('peered', '10.0.0.0/16', 'local', 167772160, 16),
                                 ('peered', '20.0.0.0/16', 'peering', 335544320, 16),
                                 ('peered', '0.0.0.0/0', 'nat', 0, 0),
                                 ('private', '10.0.0.0/16', 'local', 167772160, 16),
                                 ('private', '0.0.0.0/0', 'nat', 0, 0)) t(route_table, cidr, target, net, len)),
rules AS (SELECT * FROM (VALUES (1, 'logs', 'tcp', 9200, 9200, 0, 0, NULL), (2, 'logs', 'tcp', 9300, 9300, 0, 0, NULL),
                                (3, 'logs', 'tcp', 24224, 24224, 0, 0, NULL), (4, 'logs', 'tcp', 22, 22, 0, 0, NULL),
                                (5, 'records', 'tcp', 22, 22, NULL, NULL, 'bastion'),
                                (6, 'records', 'tcp', 8200, 8200, 167772160, 16, NULL),
                                (7, 'records', 'tcp', 0, 65535, 167772160, 16, NULL))
          t(rule_id, group_id, protocol, from_port, to_port, net, len, source_group)),
ips AS (SELECT *, regexp_full_match(dst_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                  AND list_bool_and(list_transform(string_split(dst_ip, '.'), lambda x: coalesce(TRY_CAST(x AS INT) <= 255, false))) AS dst_ok,
                 regexp_full_match(src_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                  AND list_bool_and(list_transform(string_split(src_ip, '.'), lambda x: coalesce(TRY_CAST(x AS INT) <= 255, false))) AS src_ok
        FROM flows),
addr AS (SELECT *,
  CASE WHEN dst_ok THEN list_reduce(list_transform(string_split(dst_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS dst,
  CASE WHEN src_ok THEN list_reduce(list_transform(string_split(src_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS src
  FROM ips),
routed AS (SELECT a.flow_id, arg_max(r.cidr, r.len) AS cidr, arg_max(r.target, r.len) AS target
           FROM addr a JOIN routes r ON a.route_table = r.route_table
            AND a.dst // (2::BIGINT ** (32 - r.len))::BIGINT = r.net // (2::BIGINT ** (32 - r.len))::BIGINT
           GROUP BY a.flow_id),
matched AS (SELECT a.flow_id, count(*) AS n_rules FROM addr a JOIN rules r ON a.group_id = r.group_id
             AND (r.protocol = '-1' OR a.protocol = r.protocol) AND a.port IS NOT NULL
             AND a.port BETWEEN r.from_port AND r.to_port
             AND ((r.net IS NOT NULL AND a.src IS NOT NULL
                   AND a.src // (2::BIGINT ** (32 - r.len))::BIGINT = r.net // (2::BIGINT ** (32 - r.len))::BIGINT)
                  OR (r.source_group IS NOT NULL AND a.source_group = r.source_group))
            GROUP BY a.flow_id)"""

ROUTE_LOOKUP_SQL = "WITH " + _FLOW_IPS + """
SELECT a.flow_id, a.route_table, a.dst_ip, coalesce(a.dst_ok, false) AS valid_ip, r.cidr, r.target
FROM addr a LEFT JOIN routed r USING (flow_id)
"""

INGRESS_CHECK_SQL = "WITH " + _FLOW_IPS + """
SELECT a.flow_id, a.group_id, coalesce(m.n_rules, 0) > 0 AS allowed, coalesce(m.n_rules, 0)::INT AS n_rules
FROM addr a LEFT JOIN matched m USING (flow_id)
"""

FLOW_VERDICTS_SQL = "WITH " + _FLOW_IPS + """
SELECT CAST(a.ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(r.target, 'none') AS target,
       m.n_rules IS NOT NULL AS allowed, count(*) AS n_flows, sum(a.bytes) AS bytes
FROM addr a LEFT JOIN routed r USING (flow_id) LEFT JOIN matched m USING (flow_id)
GROUP BY 1, 2, 3
"""

TOP_TALKERS_SQL = """
SELECT route_table, day, rank, dst_ip, bytes, n_flows FROM (
  SELECT route_table, day, dst_ip, bytes, n_flows,
         row_number() OVER (PARTITION BY route_table, day ORDER BY bytes DESC, dst_ip) AS rank
  FROM (SELECT route_table, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, dst_ip, sum(bytes) AS bytes, count(*) AS n_flows
        FROM flows GROUP BY 1, 2, 3))
WHERE rank <= 10
"""
