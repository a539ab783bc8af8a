"""A plain-Python reading of chart responses, used as the brute-force reference in tests."""

from __future__ import annotations

import datetime as dt
import json
import math

FIELDS = ["close", "high", "low", "open", "volume"]


def _reject(token):
    raise ValueError(token)


def parse(body):
    """The parsed body, or None when it is null or not strict JSON."""
    if body is None:
        return None
    try:
        return json.loads(body, parse_constant=_reject)
    except ValueError:
        return None


def doc_of(body):
    v = parse(body)
    if not isinstance(v, dict):
        return None
    chart = v.get("chart")
    if not isinstance(chart, dict):
        return None
    result = chart.get("result")
    if not isinstance(result, list) or not result or not isinstance(result[0], dict):
        return None
    return result[0]


def symbol_of(doc):
    meta = doc.get("meta") if isinstance(doc, dict) else None
    s = meta.get("symbol") if isinstance(meta, dict) else None
    return s if isinstance(s, str) else None


def _num(x, kind):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    if kind == "int":
        return int(x)
    return float(x)


def _array(v, kind):
    if not isinstance(v, list):
        return None
    return [_num(x, kind) for x in v]


def utc_date(ts):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)).strftime("%d-%m-%Y")


def blocks(doc):
    """(position, timestamp array, {field: array}) per quote block; arrays None when missing."""
    ind = doc.get("indicators")
    quote = ind.get("quote") if isinstance(ind, dict) else None
    if not isinstance(quote, list):
        return []
    ts = _array(doc.get("timestamp"), "int")
    out = []
    for i, q in enumerate(quote):
        arrays = {f: _array(q.get(f), "int" if f == "volume" else "float") if isinstance(q, dict) else None for f in FIELDS}
        out.append((i, ts, arrays))
    return out


def bars(doc):
    """(block, timestamp, close, high, low, open, volume, date) rows of a document."""
    rows = []
    for i, ts, arrays in blocks(doc):
        if ts is None or any(a is None for a in arrays.values()):
            continue
        n = max([len(ts)] + [len(a) for a in arrays.values()])
        def at(a, k):
            return a[k] if k < len(a) else None

        for k in range(n):
            t = at(ts, k)
            vals = [at(arrays[f], k) for f in FIELDS]
            rows.append((i, t, *vals, utc_date(t) if t is not None else None))
    return rows


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
