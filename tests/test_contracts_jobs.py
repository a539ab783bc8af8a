"""Contracts jobs without exact SQL: approximate aggregates, de-duplication, profiles."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from lakeferry.plans import contracts as C, updates
from lakeferry.session import run_dir
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_tolerance(spark, scale):
    df = pd.read_parquet(f"{data_dir(scale)}/contracts.parquet")
    groups = defaultdict(list)
    for t, a in zip(df.CUSTTYPE, df.AMOUNT):
        if a is not None and not math.isnan(a):
            groups[t.strip().upper() if t is not None else None].append(a)
    got = {r.custtype: r for r in C.run_amount_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (key, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_distinct_customers_within_five_percent(spark, scale):
    df = pd.read_parquet(f"{data_dir(scale)}/contracts.parquet").dropna(subset=["CREATEDATE", "CUSTID"])
    exact = df.groupby(df.CREATEDATE.dt.to_period("M")).CUSTID.nunique()
    got = {pd.Period(r.month, "M"): r.n_customers for r in C.run_monthly_distinct_customers(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact.index)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_customers_keeps_latest(spark, scale):
    df = pd.read_parquet(f"{data_dir(scale)}/customers.parquet")
    got = {r.CUSTID: r for r in C.run_dedup_customers(spark, data_dir(scale)).collect()}
    assert set(got) == set(df.CUSTID)
    for cid, rows in df.groupby("CUSTID"):
        stamps = rows.MODIFYDATE.dropna()
        best_ts = stamps.max() if len(stamps) else None
        top = rows[rows.MODIFYDATE == best_ts] if best_ts is not None else rows
        names = [n for n in top.FULLNAME if n is not None]
        g = got[cid]
        assert (pd.Timestamp(g.MODIFYDATE) if g.MODIFYDATE else None) == best_ts
        if len(top) == 1 or len(set(top.FULLNAME)) == len(top):
            assert g.FULLNAME == (max(names) if names else None)


def test_partition_profile_counts_every_row(spark):
    folder = data_dir("sf0.01")
    profile = C.run_partition_profile(spark, folder).collect()
    assert sum(r.n_rows for r in profile) == C.run_enrich(spark, folder).count()
    assert len({r.partition_id for r in profile}) == len(profile)


def test_keep_all_has_both_sides(spark):
    df = C.run_enrich_keep_all(spark, data_dir("sf0.001"))
    path = f"{run_dir(spark, 'keep_all')}/t"
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    assert {"BRID", "CUSTTYPE", "STATUS", "CUSTOMER_BRID", "CUSTOMER_CUSTTYPE", "CUSTOMER_STATUS"} < set(stored.columns)
    assert stored.count() == C.run_enrich(spark, data_dir("sf0.001")).count()
    assert stored.where("CUSTOMER_STATUS is not null").count() > 0


def test_rerun_replaces_staged_data(spark):
    lake = run_dir(spark, "rerun")
    once = C.run_enrich(spark, data_dir("sf0.001"), lake).count()
    assert C.run_enrich(spark, data_dir("sf0.001"), lake).count() == once
    merged = updates.run_apply_updates(spark, data_dir("sf0.001"), lake).count()
    assert updates.run_apply_updates(spark, data_dir("sf0.001"), lake).count() == merged
