"""Jobs over the health-probe table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import health as H
from ..session import configure
from ..sources.tables import read_table


def _probes(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "probes")


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.health_states(_probes(spark, base_dir), H.health_rules(spark))


def health_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every target's health state after each probe."""
    return _states(spark, base_dir).select("probe_id", "target", "ts", "passed", "state")


def health_flapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target and day: state changes and unhealthy probes."""
    return H.health_flapping(_states(spark, base_dir))


def health_downtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: outages and time spent unhealthy."""
    return H.health_downtime(_states(spark, base_dir))


def probe_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of passing probes per target."""
    return H.probe_availability(_probes(spark, base_dir), H.health_rules(spark))


def probe_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily latency quantiles per probe profile."""
    return H.probe_latency_quantiles(_probes(spark, base_dir))


# Reference SQL (DuckDB) for the health reports, used by the tests.

_STATES = """
rules AS (SELECT * FROM (VALUES ('log_store', 5, 5, 2, 200, 200), ('collector', 10, 3, 3, 200, 200),
                                ('record_store', 10, 3, 2, 200, 499), ('container', 5, 1, 5, 0, 0))
          t(profile, timeout_s, up, down, code_min, code_max)),
p AS (SELECT p.*, r.up, r.down,
             coalesce(p.code IS NOT NULL AND p.latency_ms IS NOT NULL AND p.code BETWEEN r.code_min AND r.code_max
                      AND p.latency_ms <= r.timeout_s * 1000, false) AS passed
      FROM probes p LEFT JOIN rules r USING (profile)),
a AS (SELECT *, row_number() OVER w AS n, lag(passed) OVER w AS prev, lead(ts) OVER w AS next_ts
      FROM p WINDOW w AS (PARTITION BY target ORDER BY ts, probe_id)),
b AS (SELECT *, max(CASE WHEN prev IS NULL OR prev <> passed THEN n END)
                OVER (PARTITION BY target ORDER BY ts, probe_id ROWS UNBOUNDED PRECEDING) AS run_first FROM a),
c AS (SELECT *, CASE WHEN passed AND n - run_first + 1 >= up THEN 'healthy'
                     WHEN NOT passed AND n - run_first + 1 >= down THEN 'unhealthy' END AS event FROM b),
states AS (SELECT *, coalesce(last_value(event IGNORE NULLS) OVER
                    (PARTITION BY target ORDER BY ts, probe_id ROWS UNBOUNDED PRECEDING), 'initial') AS state FROM c),
changes AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY target ORDER BY ts, probe_id), 'initial') AS prev_state
            FROM states)"""

HEALTH_STATES_SQL = "WITH " + _STATES + """
SELECT probe_id, target, ts, passed, state FROM states
"""

HEALTH_FLAPPING_SQL = "WITH " + _STATES + """
SELECT target, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_probes,
       count(*) FILTER (WHERE state <> prev_state) AS n_changes,
       count(*) FILTER (WHERE state = 'unhealthy') AS n_unhealthy
FROM changes GROUP BY 1, 2
"""

HEALTH_DOWNTIME_SQL = "WITH " + _STATES + """
SELECT target, count(*) FILTER (WHERE state = 'unhealthy' AND prev_state <> 'unhealthy') AS n_outages,
       coalesce(sum(CASE WHEN state = 'unhealthy' AND next_ts IS NOT NULL
                         THEN (epoch_us(next_ts) - epoch_us(ts)) / 1000000.0 END), 0.0)::DOUBLE AS unhealthy_s
FROM changes GROUP BY 1
"""

PROBE_AVAILABILITY_SQL = "WITH " + _STATES + """
SELECT target, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_probes,
       count(*) FILTER (WHERE passed) AS n_passed,
       (count(*) FILTER (WHERE passed))::DOUBLE / count(*) AS availability
FROM p GROUP BY 1, 2
"""

OUTAGE_IMPACT_SQL = "WITH " + _STATES + """,
turns AS (SELECT *, lead(ts) OVER (PARTITION BY target ORDER BY ts, probe_id) AS end_ts FROM changes WHERE state <> prev_state),
spells AS (SELECT probe_id, target, ts AS start_ts, end_ts FROM turns WHERE state = 'unhealthy'),
firsts AS (SELECT DISTINCT ON (record_id) * FROM log_records
           ORDER BY record_id, received_at, ts IS NULL, ts, tag, encode(record)),
events AS (SELECT ts AS seen, 1 AS r, (status BETWEEN 500 AND 599)::INT AS f, 0 AS e FROM proxy_requests UNION ALL
           SELECT coalesce(ts, received_at), 0, 0, 1 FROM firsts
           WHERE CASE WHEN json_valid(record) AND json_type(record::JSON) = 'OBJECT' AND json_type(record::JSON, '$.level') = 'VARCHAR'
                      THEN record::JSON->>'$.level' = 'ERROR' ELSE false END)
SELECT probe_id, target, start_ts, end_ts, coalesce(sum(r), 0)::BIGINT AS n_requests, coalesce(sum(f), 0)::BIGINT AS n_5xx,
       coalesce(sum(e), 0)::BIGINT AS n_error_logs
FROM spells LEFT JOIN events ON seen >= start_ts AND (end_ts IS NULL OR seen < end_ts) GROUP BY 1, 2, 3, 4
"""
