"""Secret versions equal a row-at-a-time model of the write log."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from tenantlake.operators import secrets as S
from tenantlake.operators import version_numbers
from tenantlake.sources.tables import read_table


def _model(ops):
    out = {}
    for (mount, path), group in ops.sort_values("op_id").groupby(["mount", "path"], sort=False):
        versions = []
        for r in group.itertuples():
            data = dict(r.data) if r.data is not None else {}
            if r.op == "put":
                versions.append([False, False, data])
            elif r.op == "patch" and versions and not versions[-1][0] and not versions[-1][1]:
                merged = dict(versions[-1][2])
                for k, v in data.items():
                    if v is None:
                        merged.pop(k, None)
                    else:
                        merged[k] = v
                versions.append([False, False, merged])
            elif r.op == "delete" and versions:
                versions[-1][0] = True
            elif r.op in ("destroy", "undelete"):
                for n in [] if r.versions is None else list(r.versions):
                    if n is not None and 1 <= n <= len(versions):
                        versions[n - 1][1 if r.op == "destroy" else 0] = r.op == "destroy" or False
        for i, (deleted, destroyed, data) in enumerate(versions):
            out[(mount, path, i + 1)] = (deleted, destroyed, None if destroyed else data)
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions_equal_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = S.version_history(read_table(spark, folder, "secret_ops")).collect()
    mine = {(r.mount, r.path, r.version): (r.deleted, r.destroyed, r.data) for r in got}
    assert mine == _model(pd.read_parquet(os.path.join(folder, "secret_ops.parquet")))


def test_versions_that_depend_on_earlier_numbers(spark, monkeypatch):
    """Made-up logs in which destroys and undeletes hit versions whose numbers depend
    on all patches before them."""
    monkeypatch.setattr(version_numbers, "BLOCK", 4)
    pick = random.Random(3)
    rows = []
    for path in ("chain", "b", "c", "d", "e", "f"):
        made = 1
        for _ in range(120 if path == "chain" else 40):
            steps = ["put", "destroy", "patch"] if path == "chain" else pick.choices(
                ["put", "patch", "patch", "delete", "undelete", "destroy"], k=4)
            for op in steps:
                data = {pick.choice("xyz"): pick.choice(["1", "2", None])} if op in ("put", "patch") else None
                named = [pick.randint(max(1, made - 4), made + 1) for _ in range(2)] + [None] if op in ("destroy", "undelete") else None
                rows.append((len(rows), dt.datetime(2025, 2, 1), "m", path, op, data, named))
                made += op in ("put", "patch") and pick.random() < 0.8
    schema = "op_id long, ts timestamp, mount string, path string, op string, data map<string,string>, versions array<int>"
    got = S.version_history(spark.createDataFrame(rows, schema).repartition(5)).collect()
    mine = {(r.mount, r.path, r.version): (r.deleted, r.destroyed, r.data) for r in got}
    frame = pd.DataFrame(rows, columns=["op_id", "ts", "mount", "path", "op", "data", "versions"])
    frame["data"] = [r[5] for r in rows]
    assert len(mine) > 300 and mine == _model(frame)
