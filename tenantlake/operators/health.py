"""Health checking over the probe table.

A probe passes when it answered (code and latency present), its code is in
the profile's range and it answered within the profile's timeout. A target
turns healthy after ``up`` passes in a row and unhealthy after ``down``
failures in a row; otherwise it keeps its state, starting from ``initial``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import exact_seconds_between, ts_literal, utc_day
from .sequences import ordered_scan

# Rules per probe profile: timeout seconds, passes to turn healthy, failures
# to turn unhealthy, lowest and highest passing code.
HEALTH_RULES = [
    ("log_store", 5, 5, 2, 200, 200),
    ("collector", 10, 3, 3, 200, 200),
    ("record_store", 10, 3, 2, 200, 499),
    ("container", 5, 1, 5, 0, 0),
]
RULE_SCHEMA = "profile string, timeout_s int, up int, down int, code_min int, code_max int"


def health_rules(spark: SparkSession, rows=HEALTH_RULES) -> DataFrame:
    return spark.createDataFrame(rows, RULE_SCHEMA)


def with_pass(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the profile's thresholds and ``passed``. Unknown profiles fail."""
    rated = probes.join(rules, "profile", "left")
    passed = (
        F.col("code").isNotNull() & F.col("latency_ms").isNotNull()
        & F.col("code").between(F.col("code_min"), F.col("code_max"))
        & (F.col("latency_ms") <= F.col("timeout_s") * 1000)
    )
    return rated.withColumn("passed", F.coalesce(passed, F.lit(False)))


KNOWN_SCHEMA = "target string, probe_id long, passed boolean, run long, state string"


def health_states(probes: DataFrame, rules: DataFrame, order: Sequence[str] = ("ts", "probe_id"),
                  known: DataFrame | None = None) -> DataFrame:
    """State of every target after each of its probes (in the order of the columns
    ``order``), with the state before it as ``prev_state`` and, as ``run``, how many
    probes in a row have passed or failed alike.

    ``known`` (``KNOWN_SCHEMA``) holds the last earlier probe of targets for which
    these probes continue a history; its rows are returned as well. The columns
    ``order`` must then be among its own.
    """
    keys, rows = ["target"], with_pass(probes, rules).withColumns(
        {"known_run": F.lit(None).cast("long"), "known_state": F.lit(None).cast("string")})
    if known is not None:
        rows = rows.unionByName(known.withColumnsRenamed({"run": "known_run", "state": "known_state"}), allowMissingColumns=True)
    rows = ordered_scan(rows, keys, order, runs={"run": "passed"}, sums={"n": F.lit(1)}, leads={"next_ts": "ts"},
                        lasts={"earlier": F.col("known_run")})
    # A run that reaches back to the known probe goes on from there.
    rows = rows.withColumn("run", F.col("run") + F.when(F.col("run") == F.col("n"), F.coalesce("earlier", F.lit(1)) - 1).otherwise(0))
    event = (
        F.when(F.col("known_state").isNotNull(), F.col("known_state"))
        .when(F.col("passed") & (F.col("run") >= F.col("up")), F.lit("healthy"))
        .when(~F.col("passed") & (F.col("run") >= F.col("down")), F.lit("unhealthy"))
    )
    rows = ordered_scan(rows, keys, order, lasts={"set_state": event}, lasts_before={"prev_set_state": event})
    rows = rows.withColumn("state", F.coalesce(F.col("set_state"), F.lit("initial"))).withColumn(
        "prev_state", F.coalesce("known_state", "prev_set_state", F.lit("initial")))
    return rows.select(
        "probe_id", "target", "profile", "ts", "passed", "state",
        "prev_state",
        "next_ts", "run",
    )


def health_flapping(states: DataFrame) -> DataFrame:
    """Per target and day: probes, state changes and unhealthy probes."""
    return (
        states.groupBy("target", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_probes"),
             F.count_if(F.col("state") != F.col("prev_state")).alias("n_changes"),
             F.count_if(F.col("state") == "unhealthy").alias("n_unhealthy"))
    )


def health_downtime(states: DataFrame) -> DataFrame:
    """Per target: outages and total seconds spent unhealthy."""
    unhealthy = F.col("state") == "unhealthy"
    return (
        states.groupBy("target")
        .agg(F.count_if(unhealthy & (F.col("prev_state") != "unhealthy")).alias("n_outages"),
             F.coalesce(F.sum(F.when(unhealthy & F.col("next_ts").isNotNull(),
                                     exact_seconds_between(F.col("next_ts"), F.col("ts")))),
                        F.lit(0.0)).alias("unhealthy_s"))
    )


def probe_availability(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per target and day: share of probes that passed their profile's rule."""
    return (
        with_pass(probes, rules)
        .groupBy("target", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_probes"), F.count_if("passed").alias("n_passed"))
        .withColumn("availability", F.col("n_passed") / F.col("n_probes"))
    )


def latency_quantiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with the exact count.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a large group costs memory in proportion to ``accuracy``,
    not to its size; the rank error is at most ``n / accuracy``.
    """
    names = list(quantiles)
    levels = [quantiles[n] for n in names]
    q = F.percentile_approx(value, levels, accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*group, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def probe_latency_quantiles(probes: DataFrame) -> DataFrame:
    """Daily median, 95th and 99th percentile latency per profile."""
    daily = probes.select("profile", utc_day(F.col("ts")).alias("day"), "latency_ms")
    return latency_quantiles(daily, ["profile", "day"], "latency_ms",
                             {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def outages(states: DataFrame) -> DataFrame:
    """Each spell in which a target was unhealthy: its first probe, and the time
    at which the target was healthy again (NULL: not yet)."""
    changes = states.filter(F.col("state") != F.col("prev_state"))
    changes = ordered_scan(changes.select("target", "ts", "probe_id", "state"), ["target"], ["ts", "probe_id"],
                           leads={"end_ts": "ts"})
    return changes.filter(F.col("state") == "unhealthy").select(
        "probe_id", "target", F.col("ts").alias("start_ts"), "end_ts")


def outage_impact(spells: DataFrame, events: DataFrame, counts: list[str]) -> DataFrame:
    """Sums of the columns ``counts`` of ``events`` (by ``ts``) within each spell,
    from its start up to but not at its end.

    Running sums over all events are read at both ends of each spell, so the
    work does not grow with how many spells an event lies in.
    """
    ends = spells.select("probe_id", F.explode(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(-1).alias("side")),
        F.struct(F.coalesce("end_ts", ts_literal("9999-12-31 00:00:00")).alias("ts"), F.lit(1).alias("side")),
    )).alias("end")).select("probe_id", "end.*", *[F.lit(0).cast("long").alias(c) for c in counts])
    # Events of one instant are added up first; an end comes before them.
    summed = events.groupBy("ts").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    rows = ends.unionByName(summed.withColumn("side", F.lit(2)), allowMissingColumns=True).withColumn("all", F.lit(0))
    rows = ordered_scan(rows, ["all"], ["ts", "side"],
                        sums={f"until_{c}": F.col(c) for c in counts})
    within = rows.filter(F.col("side") != 2).groupBy("probe_id").agg(
        *[F.sum(F.col("side") * F.col(f"until_{c}")).alias(c) for c in counts])
    return spells.join(within, "probe_id")
