"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC calendar days, JSON objects with repeated
# keys parsed (last value wins) instead of being treated as broken, adaptive
# execution for skewed joins and partition coalescing, streaming state kept in
# RocksDB (on local disk, checkpointed) rather than in the JVM heap, and Arrow
# batches of 8 MB, as each task holds several copies of one outside the heap.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to ``spark``.

    Also puts this package on the Python workers' path, for the few operators
    that run pandas code in tasks. (On a cluster the package is shipped with
    ``--py-files`` as usual; the extra path entry is then harmless.)
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    context = _context(spark)
    if context is not None:
        env = context.environment
        paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
        if _PACKAGE_PARENT not in paths:
            env["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT, *paths])
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def build_session(master: str = "local[*]", app: str = "tenantlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. Only when the session has none (a
    local run or a test) is a fresh folder made and set on the session.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", None)
        if master is None and context is not None:
            master = context.master
        if master and not master.startswith("local"):
            # A folder on this machine is not visible to executors elsewhere.
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tenantlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
