"""Price requests against the endpoint's health, in batches and as streams."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from lakeferry.operators.asof import last_before
from lakeferry.plans import api_health, price_requests, prices
from lakeferry.session import run_dir
from lakeferry.sources.files import read_source_table
from lakeferry.streaming import requests as streams
from tests.helpers import as_bag, data_dir

START = dt.datetime(2024, 5, 1)
WAIT = dt.timedelta(seconds=300)
SCALES = ["sf0.01", "odd"]


def rows(df):
    return as_bag([tuple(r) for r in df.collect()])


def checks(spark, folder):
    """(checked_at, payload_id, api, ok) in order."""
    found = api_health.api_ok(read_source_table(spark, folder, "api_payloads")).select("checked_at", "payload_id", "api", "ok").collect()
    return sorted(map(tuple, found))


def requests(spark, folder):
    """(response_id, symbol, requested_at, outcome), once each."""
    return {tuple(r) for r in prices.with_outcome(read_source_table(spark, folder, "chart_responses")).select("response_id", "symbol", "requested_at", "outcome").collect()}


def outages_of(checks, apis=None):
    """(api, first payload, start, end) of every run of failing checks."""
    found, running = [], {}
    for at, payload, api, ok in checks:
        if ok and api in running:
            found.append((api, *running.pop(api), at))
        elif not ok:
            running.setdefault(api, (payload, at))
    return [o for o in found + [(api, *first, None) for api, first in running.items()] if not apis or o[0] in apis]


@pytest.mark.parametrize("slot", ["10 seconds", "1 hour", "400 days"])
def test_last_before_equals_looking_at_every_row(spark, slot):
    draw = random.Random(3)
    times = [START + dt.timedelta(seconds=draw.randrange(300)) for _ in range(60)]
    left = [(i, draw.choice([*times, None])) for i in range(80)] + [(5, times[0])] * 2 + [(99, START - WAIT)]
    right = [(t, draw.randrange(4), draw.choice(["a", None])) for t in times[:30]] + [(None, 1, "untimed")]
    found = last_before(
        spark.createDataFrame(left, "id int, at timestamp"), spark.createDataFrame(right, "seen timestamp, tie int, value string"), "at", "seen", ["tie"], slot
    )
    key = lambda r: (r[0], r[1], r[2] or "")
    expected = [(i, at, max((r for r in right if at and r[0] and r[0] <= at), key=key, default=None)) for i, at in left]
    assert rows(found.selectExpr("id", "at", "last")) == as_bag(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_requests_last_check(spark, scale):
    folder = data_dir(scale)
    quote = [c for c in checks(spark, folder) if c[2] == api_health.QUOTE_API]
    expected = []
    for i, symbol, at, _ in requests(spark, folder):
        seen, payload, _, ok = max((c for c in quote if c[0] <= at), default=(None, None, None, None))
        expected.append((i, symbol, at, payload, seen, ok))
    assert rows(price_requests.run_requests_last_check(spark, folder)) == as_bag(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_outage_requests(spark, scale):
    folder, expected, n = data_dir(scale), [], 0
    asked = requests(spark, folder)
    for _, payload, start, end in outages_of(checks(spark, folder), [api_health.QUOTE_API]):
        during = defaultdict(list)
        for _, symbol, at, outcome in asked:
            if start <= at and (end is None or at < end):
                during[symbol.strip().upper()].append(outcome)
        outcomes = [o for found in during.values() for o in found]
        n += len(outcomes)
        expected.append((payload, start, end, len(outcomes), sum(o != "doc" for o in outcomes), sorted(s for s, found in during.items() if "doc" not in found)))
    assert rows(price_requests.run_outage_requests(spark, folder)) == as_bag(expected)
    assert n == price_requests.run_requests_last_check(spark, folder).where("not ready").count()


def alerts_of(checks):
    latest = max(at for at, *_ in checks)
    for api, payload, start, end in outages_of(checks):
        if latest > start + WAIT and (end is None or end > start + WAIT):
            yield api, payload, start, start + WAIT


def split(table, time, cuts, folder):
    """``table`` as one file per stretch of time, the earliest first."""
    for after, until in zip([None, *cuts], [*cuts, None]):
        part = table.where(f"{time} >= timestamp'{after}'" if after else "true").where(f"{time} < timestamp'{until}'" if until else "true")
        part.coalesce(1).write.mode("append").parquet(folder)


def test_stream_alerts_on_a_folder(spark):
    assert rows(streams.run_stream_alerts(spark, data_dir("odd"))) == as_bag(list(alerts_of(checks(spark, data_dir("odd")))))


def payloads_of(spark, checks):
    """Made-up health checks: (seconds, api, passes)."""
    passing, failing = '{"country": "VN", "finance": {"result": null}}', "<html>"
    made = [(i, api, START + dt.timedelta(seconds=s), 200, passing if ok else failing) for i, (s, api, ok) in enumerate(checks)]
    return spark.createDataFrame(made, "payload_id long, api string, checked_at timestamp, http_status int, body string")


def test_streams_of_part_files(spark):
    # A folder of part files holds each table.
    folder = run_dir(spark, "requests_in_parts")
    payloads = payloads_of(spark, [(0, "geo_a", False), (200, "quote_health", True), (400, "geo_a", True), (500, "geo_a", True)])
    payloads.repartition(3).write.parquet(f"{folder}/api_payloads.parquet")
    assert rows(streams.run_stream_alerts(spark, folder)) == as_bag([("geo_a", 0, START, START + WAIT)])
    made = [(i, "AB", START + dt.timedelta(seconds=s), 200, None) for i, s in enumerate((100, 300))]
    responses = spark.createDataFrame(made, "response_id long, symbol string, requested_at timestamp, http_status int, body string")
    responses.repartition(2).write.parquet(f"{folder}/chart_responses.parquet")
    expected = [(0, made[0][2], None, None), (1, made[1][2], 1, START + dt.timedelta(seconds=200))]
    assert rows(streams.run_stream_ready(spark, folder)) == as_bag(expected)


def test_alerts_do_not_depend_on_how_checks_arrive(spark):
    draw, at, made = random.Random(8), 0, []
    for _ in range(60):
        at += draw.choice([0, 60, 150, 300])
        made.append((at, draw.choice(["geo_a", "quote_health"]), draw.random() < 0.4))
    made += [(at + 10, "geo_b", False), (at + 310, "geo_a", True)]  # exactly 300 seconds, and nothing later
    payloads = payloads_of(spark, made)
    expected = as_bag(list(alerts_of(sorted((c.checked_at, c.payload_id, c.api, made[c.payload_id][2]) for c in payloads.collect()))))
    for cuts in ([], [made[n][0] for n in (9, 20, 21, 40)]):
        work = run_dir(spark, "alerts_test")
        split(payloads, "checked_at", [START + dt.timedelta(seconds=c) for c in sorted(set(cuts))], f"{work}/in")
        stream = spark.readStream.schema(payloads.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        streams.stream_alerts(stream, f"{work}/out", f"{work}/checkpoint")
        streams.stream_alerts(stream, f"{work}/out", f"{work}/checkpoint")  # started again: nothing new
        assert rows(spark.read.parquet(f"{work}/out").drop("batch_id")) == expected


def test_a_repeated_batch_gives_the_same_alerts(spark):
    work = run_dir(spark, "alerts_repeat")
    first, second = payloads_of(spark, [(0, "a", False), (100, "b", False)]), payloads_of(spark, [(301, "a", False), (350, "b", True), (900, "a", True)])
    streams.alert_batch(first, 0, f"{work}/out", f"{work}/state")
    for _ in range(2):
        streams.alert_batch(second, 1, f"{work}/out", f"{work}/state")
        assert [r.api for r in spark.read.parquet(f"{work}/out").collect()] == ["a"]


def matches(requests, checks):
    signals = [(at, payload) for at, payload, api, ok in checks if api == api_health.QUOTE_API and ok]
    for i, _, asked, _ in requests:
        found = [(i, asked, payload, at) for at, payload in signals if asked - WAIT <= at <= asked]
        yield from found or [(i, asked, None, None)]


def test_stream_ready_on_a_folder(spark):
    folder = data_dir("odd")
    assert rows(streams.run_stream_ready(spark, folder)) == as_bag(list(matches(requests(spark, folder), checks(spark, folder))))


def test_matches_do_not_depend_on_which_stream_runs_ahead(spark):
    draw = random.Random(2)
    made = sorted((draw.randrange(0, 6000, 50), draw.choice(["quote_health", "geo"]), draw.random() < 0.6) for _ in range(60))
    payloads = payloads_of(spark, made)
    asked = sorted((START + dt.timedelta(seconds=draw.randrange(0, 6400, 50)), i) for i in range(40))
    asked += asked[-1:]  # sent twice
    responses = spark.createDataFrame([(i, "AB", at, 200, None) for at, i in asked], "response_id long, symbol string, requested_at timestamp, http_status int, body string")
    known = [(c.checked_at, c.payload_id, c.api, made[c.payload_id][2]) for c in payloads.collect()]
    expected = as_bag(list(matches({(i, "AB", at, None) for at, i in asked}, known)))
    for cuts in ([1500, 3000, 4500], []), ([], [2000, 4000]):
        work = run_dir(spark, "ready_test")
        inputs = []
        for table, time, at in zip((responses, payloads), ("requested_at", "checked_at"), cuts):
            split(table, time, [START + dt.timedelta(seconds=c) for c in at], f"{work}/{time}")
            inputs.append(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/{time}"))
        streams.stream_ready(*inputs, f"{work}/out", f"{work}/checkpoint", ended=False)
        streams.stream_ready(*inputs, f"{work}/out", f"{work}/checkpoint")
        assert rows(spark.read.parquet(f"{work}/out").drop("batch_id")) == expected
