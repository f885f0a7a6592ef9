"""The accounts table: hand-written cases and a row-at-a-time model of replay."""

import datetime as dt
import hashlib
import json
import os
import re

import pandas as pd
from pyspark.sql import functions as F

from tenantlake.operators import accounts as AC
from tenantlake.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2025, 2, 1)
COLS = [f.name for f in SCHEMAS["account_changes"].fields]


def _changes(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict.fromkeys(COLS)
        base.update(change_seq=i + 1, ts=T0 + dt.timedelta(hours=i))
        base.update(r)
        full.append(tuple(base[c] for c in COLS))
    return spark.createDataFrame(full, SCHEMAS["account_changes"])


def _ins(aid, name="Acme", country="US", schema_name=None, **kw):
    row = dict(op="insert", account_id=aid, name=name, country=country, state="S", city="C",
               schema_name=schema_name)
    row.update(kw)
    return row


def test_insert_defaults_and_rules(spark):
    rows = [_ins("a1"), _ins("a2", country="U"), _ins("a3", country="US "), _ins("a4", schema_name="ACCOUNT_9"),
            _ins("a5", schema_name="account_9\n"), _ins("a6", deleted=True, deleted_at=T0),
            _ins("a1", schema_name="account_77"), _ins("a7", schema_name="account_1"), _ins(None, name=""),
            _ins("a1", schema_name="account_1"), _ins("a8", city="", schema_name="account_1")]
    got = {r.change_seq: r for r in AC.insert_batch(_changes(spark, rows)).collect()}
    assert got[1].schema_name == "account_1" and got[1].accepted and got[1].violations == []
    assert got[2].violations == ["country"]
    assert got[3].accepted and got[3].country == "US"
    assert got[4].accepted
    assert got[5].violations == ["schema_name"]
    assert got[6].accepted and got[6].deleted is False and got[6].deleted_at == T0
    assert got[7].violations == ["duplicate_id"]
    assert got[8].violations == ["duplicate_schema_name"]
    assert got[9].violations == ["name"] and re.fullmatch(r"[0-9a-f-]{36}", got[9].account_id)
    # Both keys repeated: the id is checked first. A row breaking a value
    # rule is not checked for keys.
    assert got[10].violations == ["duplicate_id"]
    assert got[11].violations == ["city"]


def test_key_conflicts_resolve_in_sequence_order(spark):
    # Row 2 loses its name to row 1; row 3 shares row 2's id, which was never
    # accepted, so row 3 is accepted.
    rows = [_ins("a", schema_name="account_50"), _ins("b", schema_name="account_50"), _ins("b", schema_name="account_51")]
    got = {r.change_seq: r.accepted for r in AC.insert_batch(_changes(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_update_keeps_pinned_columns_and_moves_updated_at(spark):
    rows = [_ins("a"), dict(op="update", account_id="a", city="New", created_at=T0 + dt.timedelta(days=9),
                            schema_id=99, set_columns=["city", "created_at", "schema_id"])]
    table = AC.replay(_changes(spark, rows)).first()
    assert (table.city, table.created_at, table.schema_id) == ("New", T0, 1)
    assert table.updated_at == T0 + dt.timedelta(hours=1)


def test_invalid_update_and_early_update_are_ignored(spark):
    rows = [dict(op="update", account_id="a", name="Early", set_columns=["name"]), _ins("a"),
            dict(op="update", account_id="a", country="USA", set_columns=["country"]),
            dict(op="update", account_id="a", deleted=None, set_columns=["deleted"]),
            dict(op="delete", account_id="a")]
    table = AC.replay(_changes(spark, rows)).first()
    assert (table.name, table.country, table.deleted) == ("Acme", "US", True)
    assert table.deleted_at == table.updated_at == T0 + dt.timedelta(hours=4)


def test_deleted_name_can_be_reused(spark):
    rows = [_ins("a", name="Shared"), dict(op="delete", account_id="a"), _ins("b", name="Other"),
            dict(op="insert", account_id="c", name="Shared", country="US", state="S", city="C",
                 ts=dt.datetime(2025, 2, 20)),
            dict(op="insert", account_id="d", name="Other", country="US", state="S", city="C",
                 ts=dt.datetime(2025, 2, 21))]
    got = {r.change_seq: r.accepted for r in AC.live_name_unique(_changes(spark, rows), "2025-02-16 00:00:00").collect()}
    assert got == {4: True, 5: False}


def test_purge_keeps_flag_false_rows(spark):
    rows = [_ins("a", deleted_at=T0), _ins("b"), dict(op="delete", account_id="b")]
    table = AC.replay(_changes(spark, rows))
    kept = {r.account_id for r in AC.purge_deleted(table, "2025-03-03 00:00:00", 7).collect()}
    assert kept == {"a"}


def _model(df):
    """Row-at-a-time replay of the change log."""
    def cut(v, n):
        if isinstance(v, str) and len(v) > n and re.fullmatch(r" +", v[n:]):
            return v[:n]
        return v

    def length_ok(v, lo, hi):
        v = cut(v, hi)
        return isinstance(v, str) and lo <= len(v) <= hi

    def json_ok(v):
        if v is None:
            return True
        try:
            json.loads(v, parse_constant=lambda x: (_ for _ in ()).throw(ValueError()))
            return True
        except ValueError:
            return False

    def gen(seq):
        h = hashlib.md5(f"account_changes/{seq}".encode()).hexdigest()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"

    def nn(x):
        return None if x is None or (not isinstance(x, (list, str)) and pd.isna(x)) else x

    rules = {"name": (1, 256), "country": (2, 2), "state": (1, 256), "city": (1, 256)}
    df = df.sort_values("change_seq")
    origin = df[df.op == "insert"].change_seq.min()
    table, held = {}, set()
    for r in df.itertuples():
        aid = nn(r.account_id)
        if r.op == "insert":
            sid = r.change_seq - origin + 1
            sn = nn(r.schema_name)
            sn = cut(sn if sn not in (None, "") else f"account_{sid}", 64)
            aid = aid or gen(r.change_seq)
            ok = all(length_ok(nn(getattr(r, c)), lo, hi) for c, (lo, hi) in rules.items())
            ok = ok and len(sn) <= 64 and re.fullmatch(r"(?i)account_[0-9]+", sn) is not None
            if ok and json_ok(nn(r.details)) and aid not in table and sn not in held:
                held.add(sn)
                table[aid] = dict(schema_id=sid, name=cut(r.name, 256), country=cut(r.country, 2),
                                  city=cut(r.city, 256), deleted=False, updated_at=r.ts)
        elif r.op == "update" and aid in table:
            new = dict(table[aid])
            for c in [] if r.set_columns is None else list(r.set_columns):
                if c in ("name", "country", "city", "deleted"):
                    v = nn(getattr(r, c))
                    new[c] = cut(v, rules[c][1]) if c in rules else v
                elif c == "state":
                    new["_state"] = nn(r.state)
            ok = all(length_ok(new[c], *rules[c]) for c in ("name", "country", "city"))
            ok = ok and ("_state" not in new or length_ok(new.pop("_state"), 1, 256))
            cols = [] if r.set_columns is None else list(r.set_columns)
            ok = ok and ("details" not in cols or json_ok(nn(r.details)))
            if ok:
                new["updated_at"] = r.ts
                table[aid] = new
        elif r.op == "delete" and aid in table:
            table[aid].update(deleted=True, updated_at=r.ts)
    return {v["schema_id"]: (aid, v["name"], v["country"], v["city"], v["deleted"],
                             pd.Timestamp(v["updated_at"]).tz_localize(None)) for aid, v in table.items()}


def _check_replay(spark, folder):
    changes = read_table(spark, folder, "account_changes")
    got = AC.replay(changes).select("schema_id", "account_id", "name", "country", "city", "deleted",
                                    "updated_at").collect()
    mine = {r[0]: (r[1], r[2], r[3], r[4], r[5], pd.Timestamp(r[6])) for r in got}
    want = _model(pd.read_parquet(os.path.join(folder, "account_changes.parquet")))
    assert mine == want


def test_replay_equals_model_on_sample_tables(spark, sf001):
    _check_replay(spark, sf001)


def test_replay_equals_model_on_odd_rows(spark, odd):
    _check_replay(spark, odd)


def test_violation_counts_match_rule_lists(spark, sf001):
    rows = AC.change_violations(read_table(spark, sf001, "account_changes")).collect()
    assert all(r.n_violations == len(r.violations) for r in rows)
    assert all(r.violations == sorted(r.violations) for r in rows)


def test_rollup_levels_add_up(spark, sf001):
    roll = AC.activity_rollup(read_table(spark, sf001, "account_changes"))
    totals = {r.level: r.n for r in roll.groupBy("level").agg(F.sum("n_changes").alias("n")).collect()}
    n = read_table(spark, sf001, "account_changes").count()
    assert totals == {0: n, 1: n, 2: n, 3: n}


def test_update_batch_merges_per_column_and_rejects_bad_rows(spark):
    rows = [_ins("a"), _ins("b"), _ins(None, name="NoId"),
            dict(op="update", account_id="a", city="X", set_columns=["city"]),
            dict(op="update", account_id="a", city="Y", name="A2", set_columns=["name"]),
            dict(op="update", account_id="b", country="USA", set_columns=["country"]),
            dict(op="update", account_id="zz", city="Q", set_columns=["city"])]
    got = {r.account_id: r for r in AC.update_batch(_changes(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].name, got["a"].city, got["a"].rejected) == ("A2", "X", False)
    assert got["a"].updated_at == T0 + dt.timedelta(hours=4)
    assert (got["b"].country, got["b"].rejected, got["b"].updated_at) == ("US", True, T0 + dt.timedelta(hours=1))


def test_replay_report_kinds(spark):
    rows = [dict(op="update", account_id="a", city="Early", set_columns=["city"]), _ins("a"), _ins("a"),
            _ins("b", country="USA"), dict(op="update", account_id="a", name="", set_columns=["name"]),
            dict(op="delete", account_id="nobody")]
    got = {r.kind: r.n_changes for r in AC.replay_report(_changes(spark, rows)).collect()}
    assert got == {"change_before_insert": 1, "repeat_insert": 1, "rejected_insert": 1, "rejected_update": 1,
                   "change_without_account": 1}


def test_soft_delete_marks_and_moves_updated_at(spark):
    table = AC.replay(_changes(spark, [_ins("a"), _ins("b")]))
    keys = spark.createDataFrame([("b",), ("b",), ("zz",)], "account_id string")
    got = {r.account_id: r for r in AC.soft_delete(table, keys, "2025-03-01 00:00:00").collect()}
    assert len(got) == 2 and got["a"].deleted is False
    assert got["b"].deleted and got["b"].deleted_at == got["b"].updated_at == dt.datetime(2025, 3, 1)
