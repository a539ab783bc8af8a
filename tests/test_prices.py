"""Price jobs against a plain-Python reading of the same responses."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from lakeferry.plans import prices
from tests import chart_reference as R
from tests.helpers import assert_same_rows, data_dir

SCALES = ["sf0.01", "odd"]


def _responses(scale):
    df = pd.read_parquet(f"{data_dir(scale)}/chart_responses.parquet")
    df["requested_at"] = df["requested_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return [r._asdict() for r in df.itertuples(index=False)]


def _length(a):
    return len(a) if a is not None else None


def _local_date(t):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t + 7 * 3600)).strftime("%d-%m-%Y")


def _history(rows):
    best = {}
    for r in rows:
        doc = R.doc_of(r["body"])
        if doc is None:
            continue
        sym = R.symbol_of(doc)
        for block, t, c, h, lo, o, v, d in R.bars(doc):
            if block != 0 or t is None:
                continue
            rank = (r["requested_at"], r["response_id"])
            if (sym, t) not in best or rank > best[(sym, t)][0]:
                best[(sym, t)] = (rank, (sym, t, c, h, lo, o, v, d, r["response_id"]))
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("scale", SCALES)
def test_unwrap(spark, scale):
    rows = _responses(scale)
    got = prices.run_unwrap(spark, data_dir(scale)).collect()
    expected = []
    for r in rows:
        doc = R.doc_of(r["body"])
        expected.append((r["response_id"], R.symbol_of(doc) if doc else None, json.dumps(doc, sort_keys=True) if doc else None))
    actual = [(g.response_id, g.symbol, json.dumps(json.loads(g.doc), sort_keys=True) if g.doc else None) for g in got]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten(spark, scale):
    expected = []
    for r in _responses(scale):
        doc = R.doc_of(r["body"])
        if doc is not None:
            expected += [(r["response_id"], R.symbol_of(doc), *b[1:]) for b in R.bars(doc)]
    got = prices.run_flatten(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(g) for g in got], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_block_lengths(spark, scale):
    expected = []
    for r in _responses(scale):
        doc = R.doc_of(r["body"])
        if doc is None:
            continue
        for i, ts, arrays in R.blocks(doc):
            complete = ts is not None and all(a is not None for a in arrays.values())
            rows = max([len(ts)] + [len(a) for a in arrays.values()]) if complete else 0
            expected.append((r["response_id"], i, _length(ts), *[_length(arrays[f]) for f in R.FIELDS], rows))
    got = prices.run_block_lengths(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(g) for g in got], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_outcomes(spark, scale):
    expected = Counter()
    for r in _responses(scale):
        outcome = "no_body" if r["body"] is None else "not_json" if R.parse(r["body"]) is None else "no_result" if R.doc_of(r["body"]) is None else "doc"
        expected[(r["symbol"].strip().upper(), outcome)] += 1
    got = prices.run_response_outcomes(spark, data_dir(scale)).collect()
    assert {(g.symbol, g.outcome): g.n for g in got} == dict(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_history_and_analytics(spark, scale):
    history = _history(_responses(scale))
    folder = data_dir(scale)
    assert_same_rows([tuple(g) for g in prices.run_history_merge(spark, folder).collect()], history)

    by_symbol = defaultdict(list)
    for row in history:
        by_symbol[row[0]].append(row)
    returns, averages, ranges, months = [], [], [], defaultdict(list)
    for sym, rows in by_symbol.items():
        rows.sort(key=lambda x: x[1])
        closes = [x[2] for x in rows]
        for k, row in enumerate(rows):
            prev = closes[k - 1] if k else None
            ret = row[2] / prev - 1 if row[2] is not None and prev not in (None, 0) else None
            returns.append((sym, row[1], row[2], prev, ret))
            window = [c for c in closes[max(0, k - 19) : k + 1] if c is not None]
            avg = sum(window) / len(window) if k >= 19 and window else None
            averages.append((sym, row[1], avg, len(window)))
            months[(sym, (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=row[1])).date().replace(day=1))].append(row)
        highs = [x[3] for x in rows if x[3] is not None]
        lows = [x[4] for x in rows if x[4] is not None]
        ranges.append((sym, len(rows), rows[0][1], rows[-1][1], max(highs) if highs else None, min(lows) if lows else None, rows[-1][2]))
    ohlc = []
    for (sym, month), rows in months.items():
        opens = [x for x in rows if x[5] is not None]
        closes = [x for x in rows if x[2] is not None]
        highs = [x[3] for x in rows if x[3] is not None]
        lows = [x[4] for x in rows if x[4] is not None]
        vols = [x[6] for x in rows if x[6] is not None]
        ohlc.append((sym, month, opens[0][5] if opens else None, max(highs) if highs else None, min(lows) if lows else None, closes[-1][2] if closes else None, sum(vols) if vols else None, len(rows)))
    assert_same_rows([tuple(g) for g in prices.run_daily_returns(spark, folder).collect()], returns)
    assert_same_rows([tuple(g) for g in prices.run_moving_average(spark, folder).collect()], averages)
    assert_same_rows([tuple(g) for g in prices.run_symbol_range(spark, folder).collect()], ranges)
    assert_same_rows([tuple(g) for g in prices.run_monthly_ohlc(spark, folder).collect()], ohlc)

    medians = {g.symbol: g for g in prices.run_volume_median(spark, folder).collect()}
    for sym, rows in by_symbol.items():
        vols = sorted(x[6] for x in rows if x[6] is not None)
        if not vols:
            assert sym not in medians
            continue
        n = len(vols)
        got = medians[sym]
        assert got.n_volumes == n
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, v in enumerate(vols) if v == got.median_volume]
        assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_date_labels(spark, scale):
    stamps = set()
    for r in _responses(scale):
        doc = R.doc_of(r["body"])
        if doc is not None and isinstance(doc.get("timestamp"), list):
            stamps |= {t for t in doc["timestamp"] if isinstance(t, int) and not isinstance(t, bool)}
    expected = [(t, R.utc_date(t), _local_date(t)) for t in stamps]
    assert_same_rows([tuple(g) for g in prices.run_bar_date_labels(spark, data_dir(scale)).collect()], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_landing_and_full_load(spark, scale):
    best = {}
    for r in _responses(scale):
        doc = R.doc_of(r["body"])
        sym = R.symbol_of(doc) if doc else None
        if sym is None:
            continue
        rank = (r["requested_at"], r["response_id"])
        if sym not in best or rank > best[sym][0]:
            best[sym] = (rank, doc)
    landed = prices.run_land_by_symbol(spark, data_dir(scale)).collect()
    assert {g.symbol: json.loads(g.doc) for g in landed} == {s: d for s, (_, d) in best.items()}

    expected = [(s, *b[1:]) for s, (_, d) in best.items() for b in R.bars(d)]
    got = prices.run_full_load(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(g) for g in got], expected)


def test_json_scan_keeps_arrays(spark):
    docs = prices.run_json_scan(spark, data_dir("odd")).collect()
    assert docs and all(d.meta is not None for d in docs)
    assert any(None in (q.close or []) for d in docs for q in (d.indicators.quote or []))


def test_watchlist_coverage(spark):
    folder = data_dir("odd")
    watch = pd.read_parquet(f"{folder}/watchlist.parquet")
    rows = _responses("odd")
    got = {g.symbol: g for g in prices.run_watchlist_coverage(spark, folder).collect()}
    assert set(got) == set(watch[watch.active].symbol)
    for sym, g in got.items():
        assert g.n_requests == sum(1 for r in rows if r["symbol"].strip().upper() == sym)
        docs = [r for r in rows if R.doc_of(r["body"]) is not None and R.symbol_of(R.doc_of(r["body"])) == sym]
        assert g.n_docs == len(docs)
        assert g.last_doc_at == (max(r["requested_at"] for r in docs) if docs else None)


def _meta_text(meta, key):
    v = meta.get(key) if isinstance(meta, dict) else None
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", SCALES)
def test_meta_fields(spark, scale):
    expected = []
    for r in _responses(scale):
        doc = R.doc_of(r["body"])
        if doc is None:
            continue
        meta = doc.get("meta")
        price = meta.get("regularMarketPrice") if isinstance(meta, dict) else None
        price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
        keys = ["symbol", "currency", "exchangeName", "instrumentType"]
        expected.append((r["response_id"], *[_meta_text(meta, k) for k in keys], price, _meta_text(meta, "dataGranularity"), _meta_text(meta, "range")))
    got = prices.run_meta_fields(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(g) for g in got], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_json_scan_matches_landed_docs(spark, scale):
    landed = {g.symbol: json.loads(g.doc) for g in prices.run_land_by_symbol(spark, data_dir(scale)).collect()}
    scanned = prices.run_json_scan(spark, data_dir(scale)).collect()
    assert len(scanned) == len(landed)
    for row in scanned:
        doc = landed[row.meta.symbol]
        assert row.timestamp == R._array(doc.get("timestamp"), "int")
        quote = (doc.get("indicators") or {}).get("quote")
        if not isinstance(quote, list):
            assert row.indicators is None or row.indicators.quote is None
            continue
        assert len(row.indicators.quote) == len(quote)
        for got, want in zip(row.indicators.quote, quote):
            for f in R.FIELDS:
                expected = R._array(want.get(f), "int" if f == "volume" else "float") if isinstance(want, dict) else None
                assert getattr(got, f) == expected if got is not None else expected is None


def test_fetch_then_load_pipeline(spark, tmp_path):
    from lakeferry.session import run_dir
    from lakeferry.sinks.warehouse import LakeWarehouse

    # Made-up chart responses served from local files instead of HTTP.
    docs = {
        "AAA": {"meta": {"symbol": "AAA"}, "timestamp": [1704205800, 1704292200], "indicators": {"quote": [{"close": [1.0, None], "high": [2.0, 2.5], "low": [0.5, 0.7], "open": [1.1, 1.2], "volume": [10, 20]}]}},
        "BBB": {"meta": {"symbol": "BBB"}, "timestamp": [1704205800], "indicators": {"quote": []}},
    }
    for sym, doc in docs.items():
        (tmp_path / f"{sym}.json").write_text(json.dumps({"chart": {"result": [doc], "error": None}}))
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    warehouse = LakeWarehouse(spark, run_dir(spark, "warehouse"))
    table = prices.run_prices(spark, symbols, f"file://{tmp_path}/{{symbol}}.json", run_dir(spark, "market-data"), warehouse)
    got = sorted(tuple(r) for r in table.collect())
    assert got == [("AAA", 1704205800, 1.0, 2.0, 0.5, 1.1, 10, "02-01-2024"), ("AAA", 1704292200, None, 2.5, 0.7, 1.2, 20, "03-01-2024")]


def test_only_json_numbers_are_prices(spark):
    """Made-up responses: texts and booleans among the prices, and a volume written as 7.0."""
    from lakeferry.sinks.warehouse import LakeWarehouse
    from lakeferry.session import run_dir

    quote = '{"close":["1.5",true,2.5],"high":[1,2,3],"low":[1,null,3],"open":[1,2,3],"volume":[7.0,8,"9"]}'
    body = '{"chart":{"result":[{"meta":{"symbol":"AB"},"timestamp":[60,120,180],"indicators":{"quote":[' + quote + "]}}]}}"
    responses = spark.createDataFrame([(1, "AB", dt.datetime(2024, 1, 2), 200, body)], "response_id long, symbol string, requested_at timestamp, http_status int, body string")
    expected = [(60, None, 1.0, 7), (120, None, None, 8), (180, 2.5, 3.0, None)]
    keep = ["timestamp", "close", "low", "volume"]
    assert sorted(tuple(r) for r in prices.flatten_responses(responses).select(*keep).collect()) == expected
    warehouse = LakeWarehouse(spark, run_dir(spark, "numbers_warehouse"))
    loaded = prices.full_load(spark, responses, run_dir(spark, "numbers_lake"), warehouse)
    assert sorted(tuple(r) for r in loaded.select(*keep).collect()) == expected
