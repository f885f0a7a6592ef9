"""Reports that rest on replayed accounts, rebuilt secrets or the log store, against
plain counts over what they rest on."""

import datetime as dt
import re
from collections import Counter, defaultdict

from tenantlake.plans import account_reports, secret_reports, stream_jobs
from tenantlake.sources import stores
from tenantlake.sources.tables import read_table
from tenantlake.streaming import logs as SL

AS_OF = dt.datetime(2025, 3, 3)


def test_secret_summaries(spark, sf001):
    paths = defaultdict(list)
    for r in secret_reports.secret_version_history(spark, sf001).collect():
        paths[r.mount, r.path].append(r)
    metadata, stale = {}, {}
    for path, versions in paths.items():
        times, newest = [r.created_ts for r in versions], max(versions, key=lambda r: r.version)
        metadata[path] = (newest.version, len(versions), min(times), max(times),
                          sum(r.deleted and not r.destroyed for r in versions), sum(r.destroyed for r in versions))
        if not newest.deleted and not newest.destroyed and newest.created_ts < AS_OF - dt.timedelta(days=14):
            stale[path] = (newest.version, newest.created_ts, (AS_OF - newest.created_ts).days)
    found = secret_reports.secret_metadata(spark, sf001).collect()
    assert {(r.mount, r.path): tuple(r)[2:] for r in found} == metadata
    assert {(r.mount, r.path): tuple(r)[2:] for r in secret_reports.stale_secrets(spark, sf001).collect()} == stale and stale


def test_live_accounts_and_their_requests(spark, sf001):
    live = {r.account_id: r for r in account_reports.account_replay(spark, sf001).collect() if r.deleted is not True}
    columns = ["schema_id", "account_id", "name", "country", "city", "schema_name", "updated_at"]
    given = {r.account_id for r in read_table(spark, sf001, "account_changes").select("account_id").collect()}
    found = account_reports.live_accounts(spark, sf001).select(columns).collect()
    assert len(found) == len(live)  # generated ids differ from run to run
    assert {tuple(r) for r in found if r.account_id in given} == {
        tuple(r[c] for c in columns) for r in live.values() if r.account_id in given}
    route = re.compile(r"/api/v1/resources/accounts/([^/]+)/ous/[^/]+/clusters/[^/]+/discovered-data")
    requests, errors = Counter(), Counter()
    for r in read_table(spark, sf001, "proxy_requests").collect():
        if match := route.fullmatch(r.uri.split("?")[0]):
            key = match[1], r.ts.date()
            requests[key] += 1
            errors[key] += r.status >= 400
    activity = account_reports.request_account_activity(spark, sf001).collect()
    assert {(r.account_id, r.day): (r.n_requests, r.n_errors, r.live) for r in activity} == {
        key: (n, errors[key], key[0] in live) for key, n in requests.items()}


def test_compacted_days_hold_the_same_rows(spark, sf001):
    got = stream_jobs.log_day_compaction(spark, sf001)
    want = SL.enrich(read_table(spark, sf001, "log_records")).filter("log_date < '2025-02-20'").select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_many_partition_folders_are_listed_by_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "LISTING_TASKS", 3)
    rows = spark.range(80).selectExpr("id", "concat('t', id) AS tenant")
    stores.write_partitioned(rows, f"{tmp_path}/store", ["tenant"])
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("listing", "folders of a store")
    try:
        found = stores.read_partitioned(spark, f"{tmp_path}/store", rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert [tracker.getStageInfo(s).numTasks for s in stages] == [3]
    assert sorted(found.collect()) == sorted(rows.collect())
