"""Property tests: skew-safe operators equal a brute-force reading on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.operators.joins import left_join
from lakeferry.operators.merge import latest_per_key

# Few distinct keys and many nulls, so keys repeat and some get salted.
KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
LEFT = st.lists(st.tuples(st.integers(0, 10**6), KEYS, st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), max_size=25)
RIGHT = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.text("ab", max_size=2))), max_size=8)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=LEFT, right=RIGHT, hot_rows=st.integers(1, 4))
def test_salted_left_join_matches_nested_loops(spark, left, right, hot_rows):
    l_df = spark.createDataFrame(left, "id bigint, k bigint, x double")
    r_df = spark.createDataFrame(right, "k bigint, name string")
    got = Counter(tuple(r) for r in left_join(l_df, r_df, "k", hot_rows=hot_rows).collect())
    want = Counter()
    for i, k, x in left:
        matches = [name for rk, name in right if k is not None and rk == k]
        for name in matches or [None]:
            want[(k, i, x, name)] += 1
    assert got == want


ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "é"]))),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, t int, name string")
    got = {r.k: (r.t, r.name) for r in latest_per_key(df, ["k"], [F.col("t"), F.col("name")]).collect()}

    def rank(row):
        # Nulls lowest, as in struct ordering.
        return tuple((v is not None, v) for v in row[1:])

    want = {}
    for row in rows:
        if row[0] not in want or rank(row) > rank(want[row[0]]):
            want[row[0]] = row
    assert got == {k: v[1:] for k, v in want.items()}


NUMBER = st.one_of(st.none(), st.integers(0, 10**6), st.floats(0, 1000, allow_nan=False).map(lambda v: round(v, 3)), st.just("x"))
ARRAY = st.one_of(st.none(), st.lists(NUMBER, max_size=4))
BLOCK = st.one_of(st.none(), st.dictionaries(st.sampled_from(["close", "high", "low", "open", "volume"]), ARRAY, max_size=5))
DOC = st.fixed_dictionaries(
    {"meta": st.fixed_dictionaries({"symbol": st.one_of(st.just("AAA"), st.just("b"), st.none(), st.just(3))})},
    optional={
        "timestamp": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(1_600_000_000, 1_700_000_000)), max_size=4)),
        "indicators": st.fixed_dictionaries({}, optional={"quote": st.one_of(st.none(), st.lists(BLOCK, max_size=2))}),
    },
)
ENVELOPE = st.one_of(
    DOC.map(lambda d: {"chart": {"result": [d], "error": None}}),
    st.just({"chart": {"result": None, "error": {"code": "Not Found"}}}),
    st.just({"chart": {"result": []}}),
)


@SETTINGS
@given(envelopes=st.lists(ENVELOPE, min_size=1, max_size=4))
def test_flatten_matches_plain_reading(spark, envelopes):
    import json

    from lakeferry.plans import prices
    from tests import chart_reference as R
    from tests.helpers import assert_same_rows

    # Made-up responses for the test.
    rows = [(i, "AAA", json.dumps(e)) for i, e in enumerate(envelopes)]
    responses = spark.createDataFrame(rows, "response_id bigint, symbol string, body string")
    expected = []
    for i, _, body in rows:
        doc = R.doc_of(body)
        if doc is not None:
            expected += [(i, R.symbol_of(doc), *b[1:]) for b in R.bars(doc)]
    got = [tuple(r) for r in prices.flatten_responses(responses).collect()]
    assert_same_rows(got, expected)


CHANGES = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 2)), st.integers(1, 2), st.sampled_from(["a", "b"])),
    min_size=1,
    max_size=12,
)


@SETTINGS
@given(rows=CHANGES)
def test_unique_winner_matches_brute_force(spark, rows):
    import pytest

    from lakeferry.operators.merge import unique_winner_per_key

    df = spark.createDataFrame(rows, "k bigint, t int, b int, v string")
    order = [("t", "num"), ("b", "num")]

    def rank(row):
        return ((row[1] is not None, row[1]), (row[2] is not None, row[2]))

    top = {}
    for row in set(rows):
        best = top.get(row[0])
        if best is None or rank(row) > rank(best[0]):
            top[row[0]] = [row]
        elif rank(row) == rank(best[0]):
            best.append(row)
    if any(len(v) > 1 for v in top.values()):
        with pytest.raises(Exception, match="tie"):
            unique_winner_per_key(df, "k", order, ["v"]).collect()
    else:
        got = {r.k: (r.t, r.b, r.v) for r in unique_winner_per_key(df, "k", order, ["v"]).collect()}
        assert got == {k: v[0][1:] for k, v in top.items()}
