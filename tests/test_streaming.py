"""Streaming jobs: stopped and restarted mid-stream, they equal the batch results."""

from __future__ import annotations

import datetime as dt
import json
import shutil
from collections import Counter

from pyspark.sql import functions as F

from lakeferry.plans import api_health, contracts as C, prices
from lakeferry.session import run_dir
from lakeferry.sources.files import read_parquet, read_source_table
from lakeferry.streaming import jobs as S
from tests.helpers import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _two_arrivals(spark, df, order_col, tag):
    """Split ``df`` into two halves written as files to one folder, second half later."""
    inbox = f"{run_dir(spark, tag)}/inbox"
    mark = df.select(F.percentile_approx(order_col, 0.5)).first()[0]
    first, second = df.where(F.col(order_col) <= mark), df.where(~(F.col(order_col) <= mark) | F.col(order_col).isNull())
    return inbox, first, second


def _stream(spark, inbox):
    return S.read_table_stream(spark, inbox, "parts", pattern="*.parquet", files_per_batch=1)


def test_stream_enrich_restart(spark):
    folder = data_dir("odd")
    contracts, customers = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")
    inbox, first, second = _two_arrivals(spark, contracts, "CONTRACTNO", "stream_enrich")
    work = run_dir(spark, "stream_enrich")
    first.repartition(3).write.parquet(inbox)
    S.stream_enrich(_stream(spark, inbox), customers, f"{work}/sink", f"{work}/cp")
    second.repartition(2).write.mode("append").parquet(inbox)
    S.stream_enrich(_stream(spark, inbox), customers, f"{work}/sink", f"{work}/cp")
    S.stream_enrich(_stream(spark, inbox), customers, f"{work}/sink", f"{work}/cp")
    assert_same_rows(_rows(S.read_enriched_sink(spark, f"{work}/sink")), _rows(C.enrich_contracts(contracts, customers, C.AS_OF)))


def test_stream_daily_totals_restart(spark):
    contracts = read_source_table(spark, data_dir("odd"), "contracts")
    # Arrival by contract number, so old creation dates arrive late.
    inbox, first, second = _two_arrivals(spark, contracts, "CONTRACTNO", "stream_totals")
    work = run_dir(spark, "stream_totals")
    first.repartition(3).write.parquet(inbox)
    S.stream_daily_totals(_stream(spark, inbox), f"{work}/t", f"{work}/cp")
    second.repartition(2).write.mode("append").parquet(inbox)
    S.stream_daily_totals(_stream(spark, inbox), f"{work}/t", f"{work}/cp")
    assert_same_rows(_rows(read_parquet(spark, f"{work}/t")), _rows(C.daily_totals(contracts)))


def test_stream_api_health_restart(spark):
    payloads = read_source_table(spark, data_dir("odd"), "api_payloads")
    inbox, first, second = _two_arrivals(spark, payloads, "payload_id", "stream_health")
    work = run_dir(spark, "stream_health")
    first.repartition(2).write.parquet(inbox)
    S.stream_api_health(_stream(spark, inbox), f"{work}/t", f"{work}/cp")
    second.repartition(2).write.mode("append").parquet(inbox)
    S.stream_api_health(_stream(spark, inbox), f"{work}/t", f"{work}/cp")
    assert_same_rows(_rows(read_parquet(spark, f"{work}/t")), _rows(api_health.health_counts(payloads)))


def test_stream_price_history_any_order(spark):
    responses = read_source_table(spark, data_dir("sf0.01"), "chart_responses")
    # Newest responses arrive first, so older ones must not overwrite them.
    inbox, newer, older = _two_arrivals(spark, responses.withColumn("neg", -F.unix_seconds("requested_at")), "neg", "stream_prices")
    work = run_dir(spark, "stream_prices")
    newer.drop("neg").repartition(2).write.parquet(inbox)
    S.stream_price_history(spark, _stream(spark, inbox), f"{work}/h", f"{work}/cp")
    older.drop("neg").repartition(2).write.mode("append").parquet(inbox)
    S.stream_price_history(spark, _stream(spark, inbox), f"{work}/h", f"{work}/cp")
    got = S.read_history(spark, f"{work}/h")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in prices.merged_history(responses).collect())


def test_replayed_batches_leave_sinks_unchanged(spark):
    folder = data_dir("odd")
    contracts, customers = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")
    work = run_dir(spark, "replay_sinks")
    part = contracts.where(F.col("CONTRACTNO") % 2 == 0)
    S.write_enriched_batch(part, 0, customers, f"{work}/sink")
    S.write_enriched_batch(contracts.where(F.col("CONTRACTNO") % 2 == 1), 1, customers, f"{work}/sink")
    once = _rows(S.read_enriched_sink(spark, f"{work}/sink"))
    S.write_enriched_batch(part, 0, customers, f"{work}/sink")
    assert_same_rows(_rows(S.read_enriched_sink(spark, f"{work}/sink")), once)
    assert_same_rows(once, _rows(C.enrich_contracts(contracts, customers, C.AS_OF)))

    responses = read_source_table(spark, data_dir("sf0.01"), "chart_responses")
    even, odd = responses.where("response_id % 2 = 0"), responses.where("response_id % 2 = 1")
    S.merge_history(spark, even, f"{work}/h", f"{work}/st", 0)
    S.merge_history(spark, odd, f"{work}/h", f"{work}/st", 1)
    first = _rows(S.read_history(spark, f"{work}/h"))
    assert_same_rows(first, _rows(prices.merged_history(responses)))
    # A run that stops while it swaps buckets may leave some of them removed.
    touched = {r.bucket for r in read_parquet(spark, f"{work}/st/1").select("bucket").distinct().collect()}
    for bucket in sorted(touched)[::2]:
        shutil.rmtree(f"{work}/h/bucket={bucket}".removeprefix("file:"))
    S.merge_history(spark, odd, f"{work}/h", f"{work}/st", 1)
    assert_same_rows(_rows(S.read_history(spark, f"{work}/h")), first)


# ------------------------------------------------- tables stored as a folder of part files


def _in_parts(spark, **tables):
    """A folder in which each table is a folder of several part files."""
    folder = run_dir(spark, "tables_in_parts")
    for name, df in tables.items():
        df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _checks(spark):
    """Made-up health checks of one endpoint, every second one failing."""
    made = [(i, "geo_a", dt.datetime(2024, 5, 1, i // 4), 200, '{"country": "VN"}' if i % 2 else "") for i in range(12)]
    return spark.createDataFrame(made, "payload_id long, api string, checked_at timestamp, http_status int, body string")


def test_stream_api_health_of_part_files(spark):
    found = S.run_stream_api_health(spark, _in_parts(spark, api_payloads=_checks(spark)))
    assert sorted(_rows(found)) == [("geo_a", dt.datetime(2024, 5, 1, hour), 4, 2) for hour in range(3)]


def _contracts(spark):
    """Made-up contracts of two days, one without a customer."""
    made = [(i, i % 3 or None, 1, "I", "A", 10.0 * i, dt.datetime(2024, 5, 1 + i % 2, 8)) for i in range(1, 7)]
    return spark.createDataFrame(made, "CONTRACTNO long, CUSTID long, BRID long, CUSTTYPE string, STATUS string, AMOUNT double, CREATEDATE timestamp_ntz")


def test_stream_daily_totals_of_part_files(spark):
    found = S.run_stream_daily_totals(spark, _in_parts(spark, contracts=_contracts(spark)))
    assert sorted(_rows(found)) == [(dt.date(2024, 5, 1), 3, 0, 120.0), (dt.date(2024, 5, 2), 3, 0, 90.0)]


def test_stream_enrich_of_part_files(spark):
    changed = dt.datetime(2024, 4, 1)
    made = [(i, f"Name {i}", 1, "I", "A", "user", changed) for i in (1, 2)]
    customers = spark.createDataFrame(made, "CUSTID long, FULLNAME string, BRID int, CUSTTYPE string, STATUS string, USERMODIFY string, MODIFYDATE timestamp_ntz")
    found = S.run_stream_enrich(spark, _in_parts(spark, contracts=_contracts(spark), customers=customers))
    known = [(i, i % 3, f"Name {i % 3}", "user", changed) for i in (1, 2, 4, 5)]
    expected = known + [(i, None, None, "UNKNOWN", C.AS_OF) for i in (3, 6)]
    assert sorted(_rows(found.select("CONTRACTNO", "CUSTID", "FULLNAME", "USERMODIFY", "MODIFYDATE"))) == sorted(expected)


def test_stream_price_history_of_part_files(spark):
    def body(close):
        quote = {k: [close] for k in ("open", "high", "low", "close", "volume")}
        return json.dumps({"chart": {"result": [{"meta": {"symbol": "AB"}, "timestamp": [86400], "indicators": {"quote": [quote]}}]}})

    # Made-up responses for one day; the one requested last wins.
    made = [(i, "AB", dt.datetime(2024, 5, i), 200, body(i)) for i in (3, 1, 2)]
    responses = spark.createDataFrame(made, "response_id long, symbol string, requested_at timestamp, http_status int, body string")
    found = S.run_stream_price_history(spark, _in_parts(spark, chart_responses=responses))
    assert _rows(found.select("symbol", "timestamp", "close", "response_id")) == [("AB", 86400, 3.0, 3)]
