"""Hand-written cases for health, secrets, access policy, leases, networks and settings."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tenantlake.operators import access as A
from tenantlake.operators import health as H
from tenantlake.operators import network as N
from tenantlake.operators import requests as R
from tenantlake.operators import secrets as S
from tenantlake.operators import settings as ST

T0 = dt.datetime(2025, 2, 1)


def _probes(spark, codes, target="t1", profile="log_store"):
    rows = [(i + 1, T0 + dt.timedelta(seconds=10 * i), target, profile, c, 100) for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, "probe_id long, ts timestamp, target string, profile string, code int, latency_ms int")


def test_health_states_thresholds(spark):
    probes = _probes(spark, [200] * 5 + [500, 200, 500, 500])
    states = [r.state for r in H.health_states(probes, H.health_rules(spark)).orderBy("probe_id").collect()]
    assert states == ["initial"] * 4 + ["healthy"] * 4 + ["unhealthy"]


def test_health_timeout_and_missing_answer_fail(spark):
    rows = [(1, T0, "t", "log_store", 200, 5000), (2, T0, "t", "log_store", 200, 5001),
            (3, T0, "t", "log_store", None, None), (4, T0, "t", "unknown", 200, 1)]
    probes = spark.createDataFrame(rows, "probe_id long, ts timestamp, target string, profile string, code int, latency_ms int")
    passed = [r.passed for r in H.with_pass(probes, H.health_rules(spark)).orderBy("probe_id").collect()]
    assert passed == [True, False, False, False]


def test_health_downtime_counts_time_to_next_probe(spark):
    probes = _probes(spark, [500, 500, 500, 200, 200, 200, 200, 200])
    states = H.health_states(probes, H.health_rules(spark))
    row = H.health_downtime(states).first()
    assert row.n_outages == 1
    # Unhealthy from the second failure until the fifth pass in a row: probes 2 to 7.
    assert row.unhealthy_s == 60.0


def _ops(spark, ops):
    # Secret field values in these cases are made up for the tests.
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), "ops", "svc/db", op, data, versions)
            for i, (op, data, versions) in enumerate(ops)]
    return spark.createDataFrame(rows, "op_id long, ts timestamp, mount string, path string, op string, "
                                       "data map<string,string>, versions array<int>")


def test_put_put_delete_put(spark):
    ops = _ops(spark, [("put", {"a": "1"}, None), ("put", {"a": "2"}, None), ("delete", None, None),
                       ("put", {"a": "3"}, None)])
    versions = S.version_history(ops)
    got = sorted((r.version, r.deleted) for r in versions.collect())
    assert got == [(1, False), (2, True), (3, False)]
    current = S.read_current(versions).first()
    assert (current.version, current.data) == (3, {"a": "3"})


def test_deleted_newest_version_hides_path_but_not_older_ones(spark):
    ops = _ops(spark, [("put", {"a": "1"}, None), ("put", {"a": "2"}, None), ("delete", None, None)])
    versions = S.version_history(ops)
    assert S.read_current(versions).count() == 0
    assert S.read_version(versions, 1).first().data == {"a": "1"}


def test_patch_merges_and_removes_fields(spark):
    ops = _ops(spark, [("put", {"a": "1", "b": "2"}, None), ("patch", {"b": None, "c": "3"}, None)])
    versions = S.version_history(ops)
    assert S.read_current(versions).first().data == {"a": "1", "c": "3"}


def test_patch_rejected_on_deleted_then_accepted_after_undelete(spark):
    ops = _ops(spark, [("put", {"a": "1"}, None), ("delete", None, None), ("patch", {"b": "2"}, None),
                       ("undelete", None, [1, 9]), ("patch", {"b": "2"}, None), ("destroy", None, [1])])
    raw = ops
    results = {r.op_id: (r.accepted, r.version) for r in S.patch_results(raw, S.version_history(raw)).collect()}
    assert results == {3: (False, None), 5: (True, 2)}
    history = {r.version: (r.deleted, r.destroyed, r.data) for r in S.version_history(raw).collect()}
    assert history == {1: (False, True, None), 2: (False, False, {"a": "1", "b": "2"})}


def test_policy_longest_prefix_and_deny(spark):
    rows = [(1, T0, "h", "read", "ops/data/x", None), (2, T0, "h", "list", "ops/metadata/x", None),
            (3, T0, "h", "update", "user/undelete/x", None), (4, T0, "h", "login", None, 60)]
    audit = spark.createDataFrame(rows, "audit_id long, ts timestamp, holder string, operation string, path string, ttl_s int")
    got = {r.audit_id: (r.rule, r.allowed) for r in A.policy_decisions(audit).collect()}
    assert got == {1: ("ops/data/*", True), 2: ("ops/metadata/*", False), 3: (None, False)}


def test_policies_as_rows_equal_a_plain_search(spark):
    pick = random.Random(2)
    folder = lambda n: "".join(pick.choice("ab/é") for _ in range(n))
    rules = {(pick.choice("hk"), folder(pick.randint(0, 9)) + "*"): sorted(pick.sample(["read", "list", "update"], 2)) for _ in range(3000)}
    rows = [(i, T0, pick.choice("hkx"), pick.choice(["read", "list"]), folder(pick.randint(0, 14)), None) for i in range(500)]
    audit = spark.createDataFrame(rows, "audit_id long, ts timestamp, holder string, operation string, path string, ttl_s int")
    policies = spark.createDataFrame([(*key, caps) for key, caps in rules.items()], "holder string, pattern string, capabilities array<string>")
    wanted = {}
    for i, _, holder, operation, path, _ in rows:
        rule = next((p for n in range(len(path), -1, -1) if (holder, p := path[:n] + "*") in rules), None)
        wanted[i] = (rule, rule is not None and operation in rules[holder, rule])
    assert {r.audit_id: (r.rule, r.allowed) for r in A.decisions_by_table(audit, policies).collect()} == wanted
    role = spark.createDataFrame(A.POLICY, "pattern string, capabilities array<string>")
    assert A.decisions_by_table(audit, role).exceptAll(A.policy_decisions(audit)).count() == 0


def test_lease_end_is_exclusive_and_ttl_is_capped(spark):
    rows = [(1, T0, "h", "login", None, 60), (2, T0 + dt.timedelta(seconds=59), "h", "read", "p", None),
            (3, T0 + dt.timedelta(seconds=60), "h", "read", "p", None),
            (4, T0, "g", "read", "p", None), (5, T0, "g", "login", None, 10 ** 7),
            (6, T0 + dt.timedelta(seconds=259199), "g", "read", "p", None)]
    audit = spark.createDataFrame(rows, "audit_id long, ts timestamp, holder string, operation string, path string, ttl_s int")
    got = {r.audit_id: (r.grant_id, r.status) for r in A.lease_checks(audit).collect()}
    # A use at the same time as a later-numbered grant sees that grant.
    assert got == {2: (1, "valid"), 3: (1, "expired"), 4: (5, "valid"), 6: (5, "valid")}


def test_route_lookup_longest_prefix(spark):
    rows = [(1, "peered", "20.0.2.5"), (2, "private", "20.0.2.5"), (3, "isolated", "20.0.2.5"),
            (4, "peered", "10.0.1.10"), (5, "peered", "bad")]
    flows = spark.createDataFrame(rows, "flow_id long, route_table string, dst_ip string")
    got = {r.flow_id: (r.target, r.cidr) for r in N.route_lookup(flows).collect()}
    assert got == {1: ("peering", "20.0.0.0/16"), 2: ("nat", "0.0.0.0/0"), 3: (None, None),
                   4: ("local", "10.0.0.0/16"), 5: (None, None)}


def test_ingress_overlapping_rules_keep_one_row(spark):
    rows = [(1, "records", None, "10.0.4.1", "tcp", 8200), (2, "records", "bastion", "1.2.3.4", "tcp", 22),
            (3, "logs", None, "1.2.3.4", "icmp", None), (4, "cache", None, "10.0.0.1", "tcp", 22)]
    flows = spark.createDataFrame(rows, "flow_id long, group_id string, source_group string, src_ip string, protocol string, port int")
    got = {r.flow_id: (r.allowed, r.n_rules) for r in N.ingress_check(flows).collect()}
    assert got == {1: (True, 2), 2: (True, 1), 3: (False, 0), 4: (False, 0)}


def test_latest_release_text_and_numeric(spark):
    rows = [(1, "s", "database", "engine_version", "16.9", T0), (2, "s", "database", "engine_version", "16.10", T0),
            (3, "s", "database", "engine_version", "v16.4", T0)]
    params = spark.createDataFrame(rows, "param_id long, stack_name string, stack_kind string, name string, value string, updated_at timestamp")
    row = ST.latest_release(params).first()
    assert (row.latest_text, row.latest_numeric, row.n_versions) == ("v16.4", "16.10", 3)


def test_settings_audit_exact_values(spark):
    rows = [(1, "s", "k", "keys", " 5", T0), (2, "s", "k", "keys", None, T0), (3, "s", "k", "nodes", "4", T0),
            (4, "s", "k", "role", "ab", T0), (5, "s", "k", "keys", "5\n", T0), (6, "s", "k", "other", "x", T0)]
    params = spark.createDataFrame(rows, "param_id long, stack_name string, stack_kind string, name string, value string, updated_at timestamp")
    got = {r.param_id: (r.value_used, r.violations) for r in ST.settings_audit(params).collect()}
    assert got == {1: (" 5", ["pattern"]), 2: ("5", []), 3: ("4", ["not_allowed"]), 4: ("ab", ["too_short"]),
                   5: ("5\n", ["pattern"])}
    # Row 6 becomes a made-up password setting.
    masked = {r.param_id: r.value_out for r in ST.masked_settings(params.withColumn(
        "name", F.when(F.col("param_id") == 6, "password").otherwise(F.col("name")))).collect()}
    assert masked[6] == "****"


def test_peering_groups_follow_references_both_ways(spark, scratch):
    # A chain a-b-c-d-e plus a separate pair x-y and a lone stack z.
    links = [("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("x", "y")]
    rows = [(i, s, "network", "peer_stack", p, T0) for i, (s, p) in enumerate(links)]
    rows.append((99, "z", "cache", "nodes", "3", T0))
    params = spark.createDataFrame(rows, "param_id long, stack_name string, stack_kind string, name string, value string, updated_at timestamp")
    got = {r.stack_name: (r.component, r.size) for r in ST.peering_groups(params).collect()}
    assert got == {**{n: ("a", 5) for n in "abcde"}, "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}


def test_long_peering_chain_is_one_group(spark):
    # Least name at one end, second least at the other: names travel the whole chain.
    names = ["a", *[f"m{i:03}" for i in range(198)], "b"]
    rows = [(i, s, "network", "peer_stack", p, T0) for i, (s, p) in enumerate(zip(names, names[1:], strict=False))]
    params = spark.createDataFrame(rows, "param_id long, stack_name string, stack_kind string, name string, value string, updated_at timestamp")
    assert {(r.component, r.size) for r in ST.peering_groups(params).collect()} == {("a", 200)}


def test_uris_outside_all_routes_go_to_the_default(spark):
    requests = spark.createDataFrame([(1, "*"), (2, "http://host/x")], "request_id long, uri string")
    assert {(r.route, r.upgrade) for r in R.classify_requests(requests).collect()} == {("default", False)}


def test_resolve_stack_refs_statuses(spark):
    # Made-up stacks: n1 -> a -> b -> c -> d (stops after three moves), n2 -> gone (missing),
    # n3 has two peers (ambiguous), n4 has none, n5 -> n4 (ok after one move).
    refs = [("n1", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "n1"), ("n2", "gone"), ("n3", "a"),
            ("n3", "b"), ("n3", "a"), ("n5", "n4"), ("n5", "")]
    rows = [(i, s, "network" if s.startswith("n") else "cache", "peer_stack", p, T0) for i, (s, p) in enumerate(refs)]
    rows.append((90, "n4", "network", "nodes", "3", T0))
    params = spark.createDataFrame(rows, "param_id long, stack_name string, stack_kind string, name string, value string, updated_at timestamp")
    got = {r.stack_name: (r.depth, r.last_stack, r.status, r.failed_step) for r in ST.resolve_stack_refs(params).collect()}
    assert got == {"n1": (3, "c", "ok", None), "n2": (0, "n2", "missing", 1), "n3": (0, "n3", "ambiguous", 1),
                   "n4": (0, "n4", "ok", None), "n5": (1, "n4", "ok", None)}


def test_admins_by_domain_orders_across_partitions(spark):
    from tenantlake.operators.admins import admins_by_domain
    # Made-up addresses: many in one domain so its run spans several partitions.
    emails = [f"user{i:04d}@big.example" for i in range(500)] + ["Zed@small.example", "amy@small.example",
                                                                   "no-at-sign", "b@small.example"]
    df = spark.createDataFrame([(e,) for e in emails * 2], "email string")
    got = {r.domain: (r.members, r.n_members) for r in admins_by_domain(df).collect()}
    big = sorted(e for e in emails if e.endswith("@big.example"))
    assert got["big.example"] == (" ".join(big), 500)
    assert got["small.example"] == ("Zed@small.example amy@small.example b@small.example", 3)
    assert got[""] == ("no-at-sign", 1)


def test_orphaned_tenant_secrets(spark):
    # Made-up secret values.
    ops = spark.createDataFrame(
        [(1, T0, "user", "tenants/account_1/db", "put", {"p": "x"}, None),
         (2, T0, "user", "tenants/account_2/db", "put", {"p": "y"}, None),
         (3, T0, "user", "tenants/account_3/db", "put", {"p": "z"}, None),
         (4, T0, "user", "tenants/account_3/db", "delete", None, None),
         (5, T0, "ops", "service/db", "put", {"p": "w"}, None)],
        "op_id long, ts timestamp, mount string, path string, op string, data map<string,string>, versions array<int>")
    live = spark.createDataFrame([("account_1",)], "schema_name string")
    got = [(r.path, r.tenant) for r in S.orphaned_tenant_secrets(S.version_history(ops), live).collect()]
    assert got == [("tenants/account_2/db", "account_2")]
