"""HTTP fetches run on the executors.

A table of symbols is spread over tasks; each task requests its symbols one by one
and returns the body or the error for each, so a failing endpoint never fails the
job.  Any URL that Python opens will do: ``http(s)``, ``file`` or ``data``.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "symbol string, url string, http_status int, body string, error string, fetched_at timestamp"
FETCH_COLUMNS = ["symbol", "url", "http_status", "body", "error", "fetched_at"]


def _fetch(url: str, headers: dict[str, str], timeout: float) -> tuple[int | None, str | None, str | None]:
    """``(status, body, error)`` of one request."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as response:
            return getattr(response, "status", None), response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}: {e.reason}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def fetch_charts(
    symbols: DataFrame, url: Column | str, headers: dict[str, str] | None = None, timeout: float = 30.0, per_task: int = 50
) -> DataFrame:
    """Fetch one URL for every row of ``symbols``.

    ``url`` is a column, or a template in which ``{symbol}`` stands for the symbol.
    Returns ``(symbol, url, http_status, body, error, fetched_at)``.  A task makes
    about ``per_task`` requests and passes on each answer as it comes.  A task retry
    refetches its symbols, so land the result once (e.g. write it) before using it
    more than once.
    """
    if isinstance(url, str):
        url = F.replace(F.lit(url), F.lit("{symbol}"), F.col("symbol"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, address in zip(batch["symbol"], batch["url"]):
                answer = _fetch(address, headers or {}, timeout)
                row = (symbol, address, *answer, dt.datetime.now(dt.timezone.utc))
                yield pd.DataFrame([row], columns=FETCH_COLUMNS).astype({"http_status": "Int32"})

    tasks = -(-symbols.count() // per_task) or 1
    return symbols.select("symbol", url.alias("url")).repartition(tasks).mapInPandas(fetch, FETCH_SCHEMA)
