"""Target health tracked from the probe stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.health import HEALTH_RULES, KNOWN_SCHEMA, health_rules, health_states
from .runtime import fan_out, read_batches, write_batch

CHANGE_SCHEMA = "target string, probe_id long, ts timestamp, state string"


def known_states(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each target's last probe, run and state, as the newest micro-batch left them."""
    states = read_batches(spark, root, KNOWN_SCHEMA, before)
    newest = states.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def health_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, rules=HEALTH_RULES,
                  once: bool = True):
    """Emit every health change, in order of arrival (``probe_id``), across restarts.

    A micro-batch is scanned like a table of probes that continues each target's
    known state, so one busy target's probes spread over many tasks. Changes go to a
    folder of their own for each micro-batch under ``out``, the targets' states to one
    under ``<out>_states``; a repeated micro-batch starts from the same states and
    replaces both. Probes that arrived before a target's last one are passed over.
    """
    states_root = f"{out}_states"

    def track(probes: DataFrame, batch_id: int) -> None:
        known = known_states(spark, states_root, before=batch_id)
        last = known.select("target", F.col("probe_id").alias("last_probe"))
        fresh = probes.join(last, "target", "left").where("last_probe is null or probe_id > last_probe").drop("last_probe")
        states = health_states(fresh, health_rules(spark, rules), ["probe_id"], known)
        write_batch(batch_changes(states), out, batch_id)
        write_batch(states.groupBy("target").agg(F.max_by(F.struct("probe_id", "passed", "run", "state"), "probe_id").alias("s"))
                    .select("target", "s.*"), states_root, batch_id)

    return fan_out(stream, [track], checkpoint, once)


def batch_changes(states: DataFrame) -> DataFrame:
    """The probes that changed their target's state."""
    return states.filter(F.col("state") != F.col("prev_state")).select("target", "probe_id", "ts", "state")
