"""Operators on small hand-built rows, including null keys, repeats and ties."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.functions import json as J
from lakeferry.functions.calendar import LOCAL_TZ, epoch_to_date, format_date
from lakeferry.operators.intervals import assign_daily_intervals, assign_fixed_intervals
from lakeferry.operators.joins import left_join
from lakeferry.operators.merge import latest_per_key, unique_winner_per_key, upsert, validate_unique_keys
from lakeferry.plans.contracts import enrich_contracts

T = dt.datetime


def _contracts(spark):
    rows = [(1, 10, 5.0), (2, 10, 6.0), (3, 10, None), (4, None, 1.0), (5, None, 2.0), (6, 99, 3.0), (7, 20, 4.0), (8, 30, 0.0)]
    return spark.createDataFrame(rows, "CONTRACTNO bigint, CUSTID bigint, AMOUNT double")


def _customers(spark):
    rows = [(10, "a", None), (20, "b1", "u"), (20, "b2", ""), (30, None, "x"), (None, "nokey", "y")]
    return spark.createDataFrame(rows, "CUSTID bigint, FULLNAME string, USERMODIFY string")


@pytest.mark.parametrize("hot_rows", [None, 1, 2, 1000])
def test_salted_left_join_equals_plain_join(spark, hot_rows):
    left, right = _contracts(spark), _customers(spark)
    got = Counter(tuple(r) for r in left_join(left, right, "CUSTID", hot_rows=hot_rows).collect())
    want = Counter(tuple(r) for r in left.join(right, "CUSTID", "left").collect())
    assert got == want
    # Key 20 matches two customers; null keys never match.
    assert sum(1 for r in got.elements() if r[1] == 7) == 2
    assert all(r[3] is None for r in got.elements() if r[0] is None)


def test_join_refuses_clashing_names(spark):
    left = _contracts(spark).withColumn("BRID", F.lit(1))
    right = _customers(spark).withColumn("BRID", F.lit(2))
    with pytest.raises(ValueError, match="BRID"):
        left_join(left, right, "CUSTID")


def test_enrich_defaults_and_drop(spark):
    contracts = _contracts(spark).withColumns({"BRID": F.lit(1), "CUSTTYPE": F.lit("I"), "STATUS": F.lit("A"), "CREATEDATE": F.lit(None).cast("timestamp_ntz")})
    customers = _customers(spark).withColumns({"BRID": F.lit(2), "CUSTTYPE": F.lit("C"), "STATUS": F.lit("A"), "MODIFYDATE": F.lit(None).cast("timestamp_ntz")})
    out = enrich_contracts(contracts, customers, T(2024, 8, 22), hot_rows=1)
    assert out.columns == ["CUSTID", "CONTRACTNO", "AMOUNT", "CREATEDATE", "FULLNAME", "USERMODIFY", "MODIFYDATE"]
    rows = out.collect()
    assert len(rows) == 9
    by_no = {}
    for r in rows:
        by_no.setdefault(r.CONTRACTNO, []).append(r)
    assert by_no[4][0].USERMODIFY == "UNKNOWN" and by_no[4][0].FULLNAME is None
    assert by_no[6][0].USERMODIFY == "UNKNOWN"
    assert sorted(r.USERMODIFY for r in by_no[7]) == ["", "u"]
    assert all(r.MODIFYDATE == T(2024, 8, 22) for r in rows)
    assert dict(out.dtypes)["MODIFYDATE"] == "timestamp_ntz"


def test_latest_per_key_nulls_lowest(spark):
    rows = [(1, None, "z"), (1, T(2024, 1, 1), "a"), (2, None, None), (2, None, "b"), (3, T(2024, 1, 2), "a"), (3, T(2024, 1, 2), "b")]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, name string")
    got = {r.k: (r.ts, r.name) for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("name")]).collect()}
    assert got == {1: (T(2024, 1, 1), "a"), 2: (None, "b"), 3: (T(2024, 1, 2), "b")}


def test_unique_winner_fails_on_distinct_ties(spark):
    ok = spark.createDataFrame([(1, T(2024, 1, 1), 1, "a"), (1, T(2024, 1, 1), 1, "a"), (1, T(2023, 1, 1), 2, "b")], "k bigint, ts timestamp_ntz, b int, v string")
    got = unique_winner_per_key(ok, "k", [("ts", "ts"), ("b", "num")], ["v"]).collect()
    assert [(r.k, r.v) for r in got] == [(1, "a")]
    # A null order value ranks lowest and never makes a tie.
    with_null = spark.createDataFrame([(2, None, 1, "x"), (2, T(2024, 1, 1), None, "y"), (2, T(2024, 1, 1), 3, "z")], "k bigint, ts timestamp_ntz, b int, v string")
    assert [(r.k, r.v) for r in unique_winner_per_key(with_null, "k", [("ts", "ts"), ("b", "num")], ["v"]).collect()] == [(2, "z")]
    tied = spark.createDataFrame([(1, T(2024, 1, 1), 1, "a"), (1, T(2024, 1, 1), 1, None)], "k bigint, ts timestamp_ntz, b int, v string")
    with pytest.raises(Exception, match="tie"):
        unique_winner_per_key(tied, "k", [("ts", "ts"), ("b", "num")], ["v"]).collect()


def test_upsert_replaces_and_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    once = upsert(target, updates, ["k"])
    twice = upsert(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([(1, "a"), (2, "B"), (3, "C")])


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_strict_keys_reject_repeats_and_nulls(spark, rows):
    with pytest.raises(ValueError):
        validate_unique_keys(spark.createDataFrame(rows, "k bigint, v string"), ["k"])


def test_interval_boundaries(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1, 0, 0)), (2, T(2024, 1, 1, 1, 59, 59)), (3, T(2024, 1, 1, 2, 0)), (4, T(1500, 1, 1)), (5, None)], "id bigint, ts timestamp_ntz")
    two = {r.id: (r.interval_start, r.interval_end) for r in assign_fixed_intervals(df, "ts", 7200).collect()}
    assert two[1] == (T(2024, 1, 1), T(2024, 1, 1, 2)) and two[2] == two[1]
    assert two[3] == (T(2024, 1, 1, 2), T(2024, 1, 1, 4))
    assert two[4] == (T(1500, 1, 1), T(1500, 1, 1, 2)) and 5 not in two
    day = {r.id: (r.interval_start, r.interval_end) for r in assign_daily_intervals(df, "ts").collect()}
    assert day[1] == (T(2024, 1, 1), T(2024, 1, 2)) and 5 not in day


def test_epoch_dates_in_utc_and_local_zone(spark):
    for zone in ["UTC", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            r = spark.range(1).select(
                format_date(epoch_to_date(F.lit(1704139200))).alias("utc"),
                format_date(epoch_to_date(F.lit(1704139200), LOCAL_TZ)).alias("local"),
            ).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert (r.utc, r.local) == ("01-01-2024", "02-01-2024")


# Bodies below are made up for the test.
BODIES = [
    ('{"country": "Vietnam"}', True, False, "object"),
    ('{"country": "  "}', True, False, "object"),
    ('{"country": ""}', False, False, "object"),
    ('{"country": null}', False, False, "object"),
    ('{"country": 5}', False, False, "object"),
    ('{"geo": {"country": "VN"}}', False, False, "object"),
    ('["country"]', False, False, "other_json"),
    ('{"country": "Vi', False, False, "not_json"),
    ("<html>busy</html>", False, False, "not_json"),
    ("  ", False, False, "empty"),
    ("", False, False, "empty"),
    (None, False, False, "null_body"),
    ('{"finance": {"result": null}}', False, True, "object"),
    ('{"finance": {"result": []}}', False, False, "object"),
    ('{"finance": {}}', False, False, "object"),
    ('{"finance": null}', False, False, "object"),
    ('{"finance": [{"result": null}]}', False, False, "object"),
    ("null", False, False, "other_json"),
    ('{"country": "Vi\\u1ec7t"}', True, False, "object"),
    ('{"country": "VN"} trailing', False, False, "not_json"),
    ('{"country": "VN"}{"country": "TH"}', False, False, "not_json"),
    ("1, 2", False, False, "not_json"),
    ('{"country": "VN"}]', False, False, "not_json"),
    ('{"country": "VN"}] junk', False, False, "not_json"),
    ('{"country": "' + "x" * 25_000_000 + '"}', True, False, "object"),
    ('  {"finance": {"result": null}}\n', False, True, "object"),
    ("[]", False, False, "other_json"),
    ('{"country": "", "country": "TH"}', True, False, "object"),
]


def test_payload_tests(spark):
    df = J.with_parsed(spark.createDataFrame([(i, b) for i, (b, *_) in enumerate(BODIES)], "i int, body string"), "body", "v")
    v = F.col("v")
    got = {r.i: (r.c, r.f, r.s) for r in df.select("i", J.country_ok(v).alias("c"), J.finance_ok(v).alias("f"), J.json_shape(F.col("body"), v).alias("s")).collect()}
    for i, (_, c, f, s) in enumerate(BODIES):
        assert got[i] == (c, f, s), BODIES[i][0][:80]


def test_publish_checked(spark):
    from lakeferry.plans.publish import publish_checked
    from lakeferry.session import run_dir

    work = run_dir(spark, "publish_test")
    target = f"{work}/target"
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    bad = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, v string")
    checks = {"k_not_null": F.col("k").isNull(), "v_not_null": F.col("v").isNull()}
    counts = {r.check: r.n_failed for r in publish_checked(spark, good, checks, f"{work}/s1", target).collect()}
    assert counts == {"k_not_null": 0, "v_not_null": 0}
    counts = {r.check: r.n_failed for r in publish_checked(spark, bad, checks, f"{work}/s2", target).collect()}
    assert counts == {"k_not_null": 1, "v_not_null": 0}
    assert sorted(r.k for r in spark.read.parquet(target).collect()) == [1, 2]


def test_bodies_of_every_length_are_judged_alike(spark):
    """Made-up bodies with a repeated key: short, long in all, and with one very long string."""
    bodies = ['{"a": 1, "a": 2}', '{"a": 1, "a": 2' + " " * 20_000_001 + "}", '{"a": 1, "a": 2, "b": "' + "x" * 20_000_001 + '"}']
    rows = spark.createDataFrame([(b + end,) for b in bodies for end in ("", " x")], "body string")
    found = J.with_parsed(rows, "body", "v").select(F.try_variant_get("v", "$.a", "int")).collect()
    assert [r[0] for r in found] == [2, None] * 3
