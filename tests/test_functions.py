"""Column helpers: router patterns, JSON checks, IPv4 and value rules."""

import pytest
from pyspark.sql import functions as F

from tenantlake.functions import json as J
from tenantlake.functions import validation as V
from tenantlake.functions.ipv4 import in_cidr, ipv4_to_long, is_ipv4
from tenantlake.functions.patterns import matches_collector, matches_forwarder


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_collector_single_part_and_any_parts(spark):
    df = _one_col(spark, ["app", "app.x", "app.x.y"])
    got = {r.v: (r.one, r.any) for r in df.select(
        "v", matches_collector(F.col("v"), "app.*").alias("one"),
        matches_collector(F.col("v"), "app.**").alias("any")).collect()}
    assert got == {"app": (False, True), "app.x": (True, True), "app.x.y": (False, True)}


def test_router_dialects_on_three_part_tag(spark):
    row = _one_col(spark, ["engine.app.gc"]).select(
        matches_forwarder(F.col("v"), "engine.*").alias("a"),
        matches_collector(F.col("v"), "engine.*").alias("b"),
        matches_collector(F.col("v"), "engine.**").alias("c"),
        matches_collector(F.col("v"), "*.**").alias("d")).first()
    assert tuple(row) == (True, False, True, True)


def test_patterns_are_case_sensitive_and_whole_tag(spark):
    df = _one_col(spark, ["Engine.app", "xengine.app", "engineX"])
    flags = [r[0] for r in df.select(matches_forwarder(F.col("v"), "engine.*")).collect()]
    assert flags == [False, False, False]


def test_json_object_check(spark):
    # Made-up record texts: valid, padded, cut off, trailing text, array, scalar, repeated key.
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1', '{"a":1} x', "[1]", '"s"', '{"a":1,"a":2}', None, "plain"]
    got = [r[0] for r in _one_col(spark, texts).select(J.is_object(F.col("v"))).collect()]
    assert got == [True, True, False, False, False, False, True, False, False]


def test_more_than_one_json_value_is_not_valid(spark):
    # Made-up texts: two values, a stray closer, text after the value; then whole values of each kind.
    broken = ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1} x }', "[1][2]", "1 2", "1,2", "1],[2", "", " ", '"a', None]
    whole = ['{"a":[1]} ', "[1]", "1.5", '"x"', "true", "null", "[]"]
    df = _one_col(spark, broken + whole)
    assert [r[0] for r in df.select(J.is_valid(F.col("v"))).collect()] == [False] * len(broken) + [True] * len(whole)
    assert [r[0] for r in df.select(J.is_object(F.col("v"))).collect()] == [False] * len(broken) + [True] + [False] * 6


def test_json_string_and_integer_fields(spark):
    df = _one_col(spark, ['{"s":"x","n":5,"f":1.5,"b":true,"o":{"k":"v"}}'])
    doc = J.parse(F.col("v"))
    row = df.select(J.string_at(doc, "$.s"), J.string_at(doc, "$.n"), J.integer_at(doc, "$.n"),
                    J.integer_at(doc, "$.f"), J.string_at(doc, "$.o.k"), J.string_at(doc, "$.missing")).first()
    assert tuple(row) == ("x", None, 5, None, "v", None)


def test_ipv4(spark):
    df = _one_col(spark, ["10.0.1.10", "256.1.1.1", "1.2.3", "::1", "10.0.1.10 ", "0.0.0.0"])
    rows = df.select(is_ipv4(F.col("v")), ipv4_to_long(F.col("v"))).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False, True]
    assert rows[0][1] == (10 << 24) + (1 << 8) + 10


def test_cidr_membership_including_default_route(spark):
    df = _one_col(spark, ["20.0.2.5", "10.1.0.1"]).select(ipv4_to_long(F.col("v")).alias("ip"))
    rows = df.select(in_cidr(F.col("ip"), "20.0.0.0/16"), in_cidr(F.col("ip"), "0.0.0.0/0")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, True)]


@pytest.mark.parametrize("value,ok", [("ACCOUNT_9", True), ("account_", False), ("account_9\n", False),
                                      ("account_12", True), ("tenant_1", False)])
def test_schema_name_rule(spark, value, ok):
    got = _one_col(spark, [value]).select(V.schema_name_ok(F.col("v"), "account_")).first()[0]
    assert got is ok


@pytest.mark.parametrize("value,ok,cut", [("US", True, "US"), ("U", False, "U"), ("USA", False, "USA"),
                                          ("US ", True, "US"), ("U\t", True, "U\t")])
def test_country_length_rule_and_space_cut(spark, value, ok, cut):
    row = _one_col(spark, [value]).select(V.length_ok(F.col("v"), 2, 2), V.cut_to_limit(F.col("v"), 2)).first()
    assert (row[0], row[1]) == (ok, cut)


def test_config_cast_flags_values_that_do_not_fit(spark):
    from pyspark.sql import types as T

    from tenantlake.sources.config_tables import cast_to_schema
    df = spark.createDataFrame([("1", "x"), ("abc", None)], "id string, name string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("extra", T.IntegerType())])
    rows = cast_to_schema(df, schema).collect()
    assert [tuple(r) for r in rows] == [(1, "x", None, []), (None, None, None, ["id"])]


def test_file_topic_source_has_broker_columns(spark, sf001):
    from tenantlake.sources.streams import BROKER_COLUMNS, read_topic
    df = read_topic(spark, {"kind": "files", "path": sf001 + "/topic_messages.parquet"}, streaming=False)
    assert df.columns == BROKER_COLUMNS and df.count() > 0
