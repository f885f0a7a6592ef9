"""The shared work folder: taken from the session, made only for local runs."""

import os

import pyarrow as pa
import pytest

from tenantlake.session import shared_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _RemoteSession:
    """A session without a local SparkContext, as over Spark Connect."""

    def __init__(self, values):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise RuntimeError("no local context")


def test_configured_folder_is_used(tmp_path):
    spark = _RemoteSession({"spark.master": "yarn", "spark.checkpoint.dir": str(tmp_path)})
    assert shared_root(spark) == str(tmp_path)


def test_cluster_without_folder_is_refused():
    spark = _RemoteSession({"spark.master": "spark://cluster:7077"})
    with pytest.raises(ValueError):
        shared_root(spark)


def test_local_run_gets_a_fresh_folder():
    spark = _RemoteSession({"spark.master": "local[2]"})
    root = shared_root(spark)
    assert os.path.isdir(root)
    assert spark.conf.get("spark.checkpoint.dir") == root


def test_arrow_batches_of_long_texts_are_bounded(spark):
    texts = spark.range(0, 9000, 1, 1).selectExpr("repeat('x', 4000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 36_000_000 and max(found) < 10_000_000
