"""Account history against the replayed table, daily profiles against plain
counts, and the erasure of purged tenants' data."""

import collections
import glob
import json
import os

import pytest

from tenantlake.operators import tenants as T
from tenantlake.plans import account_reports, tenant_reports
from tenantlake.session import shared_root
from tenantlake.sources.tables import read_table

VALUES = ["schema_id", "name", "country", "state", "city", "schema_name", "details", "deleted"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_versions_are_the_replayed_accounts(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = account_reports.account_history(spark, folder).collect()
    table = account_reports.account_replay(spark, folder).collect()
    last = {r.account_id: tuple(r[c] for c in VALUES) + (r.valid_from,) for r in rows if r.current}
    assert last == {r.account_id: tuple(r[c] for c in VALUES) + (r.updated_at,) for r in table}
    accounts = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.change_seq):
        accounts[r.account_id].append(r)
    for versions in accounts.values():
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]


def test_erasure_removes_purged_tenants_only(spark, sf001):
    rows = tenant_reports.tenant_data_erasure(spark, sf001).collect()
    folder = max(glob.glob(os.path.join(shared_root(spark), "runs", "tenant_data_erasure-*")), key=os.path.getmtime)
    gone = {r.schema_name for r in rows}
    for store, table in {"logs": "log_records", "messages": "topic_messages", "secrets": "secret_ops"}.items():
        before, kept = read_table(spark, sf001, table), spark.read.parquet(os.path.join(folder, store))
        removed = sum(r.n_removed for r in rows if r.store == store)
        assert kept.count() + removed == before.count() and sorted(kept.columns) == sorted(before.columns)
        if store == "logs":
            assert removed > 0
            for r in kept.select("record").collect():
                try:
                    record = json.loads(r.record)
                except ValueError:
                    continue
                assert not (isinstance(record, dict) and record.get("tenant") in gone)


def test_secret_paths_name_their_tenant(spark):
    paths = ["tenants/a/key", "tenants/a/", "tenants/a", "tenants//x", "other/a/key", None]
    rows = T.secret_tenant(spark.createDataFrame([(p,) for p in paths], "path string")).collect()
    assert [r._tenant for r in rows] == ["a", "a", None, "", None, None]
