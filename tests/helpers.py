"""Helpers shared by the tests: table folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

PROJECT_TABLES = ["contracts", "customers", "contract_updates", "chart_responses", "api_payloads", "lake_objects", "watchlist"]


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of source tables at one scale, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(the row with floats masked, the floats in order)."""
    values = [_norm(v) for v in row]
    return tuple("<f>" if isinstance(v, float) else v for v in values), tuple(v for v in values if isinstance(v, float))


def as_bag(rows: list[tuple]) -> Counter:
    """Rows as a multiset, floats rounded to 9 significant digits (for coarse comparisons)."""
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in (_norm(x) for x in r)) for r in rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets of rows; floats equal within a relative tolerance.

    Sums of doubles depend on the order they are added in, so exact float
    equality is not expected between engines.
    """
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in enumerate((actual, expected)):
        for r in rows:
            key, floats = _split(r)
            groups.setdefault(key, [[], []])[side].append(floats)
    problems = []
    for key, (a, e) in groups.items():
        if len(a) != len(e):
            problems.append((key, len(a), len(e)))
            continue
        for fa, fe in zip(sorted(a), sorted(e)):
            if not all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(fa, fe)):
                problems.append((key, fa, fe))
                break
    assert not problems, f"{len(problems)} row groups differ (key, actual, expected), e.g. {problems[:3]}"
