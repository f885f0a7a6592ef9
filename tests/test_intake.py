"""Hand-written cases for what comes in: log lines, broker and hosted streams,
configuration tables, and large rule sets applied to flows."""

import datetime as dt
import ipaddress
import json
import os
import random

from pyspark.sql import functions as F

from tenantlake.functions import json as J
from tenantlake.operators import logs as L
from tenantlake.operators import network as N
from tenantlake.sources import config_tables as CT
from tenantlake.sources.streams import read_log_lines
from tenantlake.sources.tables import SCHEMAS
from tenantlake.streaming import logs as SL

T0 = dt.datetime(2025, 2, 1)
MESSAGE = SCHEMAS["topic_messages"]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_log_lines_survive_a_restart_with_their_text(spark, scratch):
    # Made-up log lines: escapes in tag and record, a lone record, an empty line,
    # raw tabs without a time, and an impossible date.
    lines, store, checkpoint = (os.path.join(scratch, n) for n in ("lines", "store", "checkpoint"))
    _write(lines, "a.txt", ["2025-02-01T23:59:59.000001Z\tapp\\t.x\t{\"a\": \"\\\\t\\\\\\\\n\\n\\t\\r\"}", "killed\\\\n\\tnow", ""])
    SL.store_lines(read_log_lines(spark, lines), store, checkpoint)
    _write(lines, "b.txt", ["a\tb\tc\\n", "2025-02-31T00:00:00.000000Z\tapp\t{}", "2025-02-02T00:00:00.000000Z\tapp\t{}"])
    SL.store_lines(read_log_lines(spark, lines), store, checkpoint)
    got = {tuple(r) for r in SL.read_lines(spark, store).collect()}
    assert SL.read_lines(spark, store).count() == 6
    assert got == {
        (dt.datetime(2025, 2, 1, 23, 59, 59, 1), "app\t.x", "{\"a\": \"\\t\\\\n\n\t\r\"}", True, dt.date(2025, 2, 1)),
        (None, None, "killed\\n\tnow", False, None),
        (None, None, "", False, None),
        (None, None, "a\tb\tc\\n", False, None),
        (None, None, "2025-02-31T00:00:00.000000Z\tapp\t{}", False, None),
        (dt.datetime(2025, 2, 2), "app", "{}", True, dt.date(2025, 2, 2)),
    }


def test_exported_accounts_get_their_types(spark):
    key = "0A0b0c0d-0000-4000-8000-000000000001"
    good = (1, key, "n", "2025-02-01 05:30:00.5+05:30", "2025-02-01 00:00:00+00", None, "t", "US", "s", "c", "7", "account_7", "{}")
    bad = (2, key.replace("-", ""), "n" * 257, "2025-02-30 00:00:00+00:00", "2025-02-01 00:00:00", "x", "yes", "USA", "s  ",
           None, "1.5", "a" * 65, '{"a": ')
    rows = CT.cast_to_schema(spark.createDataFrame([good, bad], SCHEMAS["accounts_dump"]), CT.ACCOUNTS,
                             CT.ACCOUNT_READERS).orderBy("row_id").collect()
    assert rows[0].cast_errors == [] and rows[0].id == key.lower() and rows[0].schema_id == 7 and rows[0].deleted is True
    assert (rows[0].created_at, rows[0].updated_at) == (dt.datetime(2025, 2, 1, 0, 0, 0, 500000), T0)
    assert set(rows[1].cast_errors) == {"id", "name", "created_at", "updated_at", "deleted_at", "deleted", "country",
                                        "schema_id", "schema_name", "details"}
    assert rows[1].state == "s  " and rows[1].schema_id is None


KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def test_field_paths_and_types(spark):
    records = ['{"a": 1, "b": {"c": null, "d": {"e": 1}}, "l": [{"x": 1}]}', '{"a": "1", "b": null, "o": {}}',
               "plain", '{"a": 1} {"z": 1}', "[1]", None]
    logs = spark.createDataFrame([("t", r) for r in records], "tag string, record string")
    got = {r.path: (r.types, r.n_records, r.n_null) for r in L.discover_fields(logs).collect()}
    assert got == {"a": (["number", "string"], 2, 0), "b": (["null", "object"], 2, 1), "b.c": (["null"], 1, 1),
                   "b.d": (["object"], 1, 0), "l": (["array"], 1, 0), "o": (["object"], 1, 0)}


def test_field_paths_to_any_depth(spark):
    def paths(value, depth, arrays, path=""):
        """(path, type) of all that lies below a value."""
        below = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else []
        if arrays and isinstance(value, list):
            below = [(f"{path}[]", v) for v in value]
        for name, v in below if depth else []:
            yield name, KINDS[type(v)]
            yield from paths(v, depth - 1, arrays, name)

    records = [{"a": {"b": {"c": {"d": None}}}, "l": [1, "x", {"y": [None, None]}]}, {"a": {"b": 1.5}, "l": [[True], []]},
               {"l": [{"y": 1}, {"y": 2}]}, {}]
    logs = spark.createDataFrame([("t", json.dumps(r)) for r in records], "tag string, record string")
    for depth, arrays in ((1, False), (4, False), (2, True), (4, True)):
        want = {}
        for record in records:
            found = set(paths(record, depth, arrays))
            for path in {p for p, _ in found}:
                types, n, nulls = want.get(path, (set(), 0, 0))
                want[path] = (types | {t for p, t in found if p == path}, n + 1, nulls + ((path, "null") in found))
        got = L.discover_fields(logs, depth, arrays).collect()
        assert {r.path: (set(r.types), r.n_records, r.n_null) for r in got} == want


def _messages(spark, values, key=b"account_1"):
    return spark.createDataFrame([("t", 0, i, key, v, T0, 0) for i, v in enumerate(values)], MESSAGE)


def test_text_after_an_object_is_never_taken_for_its_end(spark):
    texts = ['{"a":1}', '{"a":1},"end-of-document"', '{"a":1}],["x"', '{"a":1} x', ' {"a":1}\n']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.is_object(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False, False, True]


def test_large_rule_sets_equal_a_plain_search(spark):
    rng = random.Random(5)

    def address():
        return f"10.{rng.randrange(3)}.{rng.randrange(4)}.{rng.randrange(256)}"

    blocks = [f"{address()}/{rng.choice([0, 8, 14, 16, 22, 24, 28, 32])}" for _ in range(300)]
    routes = [(rng.choice("ab"), block, f"hop{i}") for i, block in enumerate(blocks)]
    rules = [(rng.choice("gh"), rng.choice(["tcp", "udp", "-1"]), low := rng.randrange(50), low + rng.randrange(50),
              rng.choice([block, None]), rng.choice(["peer", None])) for block in blocks]
    rows = [(i, rng.choice("abc"), rng.choice("ghi"), rng.choice(["peer", None]), address(), rng.choice([address(), "bad"]),
             rng.choice(["tcp", "udp"]), rng.choice([None, rng.randrange(100)])) for i in range(400)]
    flows = spark.createDataFrame(rows, "flow_id long, route_table string, group_id string, source_group string, "
                                        "src_ip string, dst_ip string, protocol string, port int")

    def inside(ip, block):
        return ip != "bad" and ipaddress.ip_address(ip) in ipaddress.ip_network(block, strict=False)

    hops, counts = {}, {}
    for i, table, group, source_group, src, dst, protocol, port in rows:
        found = [(-int(b.split("/")[1]), n) for n, (t, b, _) in enumerate(routes) if t == table and inside(dst, b)]
        hops[i] = routes[min(found)[1]][2] if found else None
        counts[i] = sum(g == group and p in (protocol, "-1") and port is not None and low <= port <= high
                        and ((b is not None and inside(src, b)) or (s is not None and s == source_group))
                        for g, p, low, high, b, s in rules)
    assert {r.flow_id: r.target for r in N.route_lookup(flows, routes).collect()} == hops
    assert {r.flow_id: r.n_rules for r in N.ingress_check(flows, rules).collect()} == counts
