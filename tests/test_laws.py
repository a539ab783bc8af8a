"""Rerun and restart laws of the writing jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.plans import contracts as C
from lakeferry.plans import prices, updates
from lakeferry.session import run_dir
from lakeferry.sinks.files import INT96_REBASE_WRITE, land_json_by_key, read_legacy_parquet, write_n_files, write_parquet
from lakeferry.sources.files import file_manifest, read_parquet, read_source_table
from tests.helpers import data_dir

D = dt.date


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_backfill_laws(spark):
    folder = data_dir("sf0.01")
    rows = C.enrich_contracts(read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")).withColumn("ds", F.col("CREATEDATE").cast("date"))
    path = f"{run_dir(spark, 'backfill')}/t"
    updates.backfill(spark, rows, path, "ds", D(2024, 2, 1), D(2024, 3, 31))
    before = _bag(spark.read.parquet(path))
    feb = _bag(spark.read.parquet(path).where(F.col("ds") < D(2024, 3, 1)))
    # A rerun changes nothing.
    updates.backfill(spark, rows, path, "ds", D(2024, 2, 1), D(2024, 3, 31))
    assert _bag(spark.read.parquet(path)) == before
    # March recomputed with no rows for the 10th: that day is cleared, February untouched.
    fewer = rows.where(F.col("ds") != D(2024, 3, 10))
    updates.backfill(spark, fewer, path, "ds", D(2024, 3, 1), D(2024, 3, 31))
    after = spark.read.parquet(path)
    assert after.where(F.col("ds") == D(2024, 3, 10)).count() == 0
    assert _bag(after.where(F.col("ds") < D(2024, 3, 1))) == feb
    assert after.where(F.col("ds") >= D(2024, 3, 1)).count() == fewer.where(F.col("ds").between(D(2024, 3, 1), D(2024, 3, 31))).count()


def test_publish_only_when_checks_pass(spark):
    folder = data_dir("sf0.01")
    target = f"{run_dir(spark, 'publish')}/target"
    write_parquet(spark.range(3), target)
    checks = {r.check: r.n_failed for r in C.run_stage_check_publish(spark, folder, target).collect()}
    assert checks["contractno_unique"] > 0
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]


def test_legacy_write_keeps_old_dates_and_restores_settings(spark):
    df = spark.createDataFrame([(1, dt.datetime(1500, 1, 1)), (2, dt.datetime(2024, 1, 1, 12, 30))], "id bigint, ts timestamp_ntz")
    before = spark.conf.get(INT96_REBASE_WRITE, None)
    path = f"{run_dir(spark, 'legacy')}/t"
    write_parquet(df, path, rebase="LEGACY")
    assert spark.conf.get(INT96_REBASE_WRITE, None) == before
    back = read_legacy_parquet(spark, path)
    assert dict(back.dtypes)["ts"] == "timestamp_ntz"
    assert sorted(back.collect()) == sorted(df.collect())


def test_landing_replaces_only_given_keys(spark):
    path = f"{run_dir(spark, 'land')}/docs"
    first = spark.createDataFrame([("A", '{"v": 1}'), ("B", '{"v": 2}')], "symbol string, doc string")
    land_json_by_key(first, path, "symbol")
    land_json_by_key(spark.createDataFrame([("A", '{"v": 3}')], "symbol string, doc string"), path, "symbol")
    land_json_by_key(spark.createDataFrame([("A", '{"v": 3}')], "symbol string, doc string"), path, "symbol")
    got = {r.symbol: json.loads(r.value) for r in spark.read.schema("value string, symbol string").text(path).collect()}
    assert got == {"A": {"v": 3}, "B": {"v": 2}}


def test_write_n_files(spark):
    path = f"{run_dir(spark, 'nfiles')}/t"
    write_n_files(spark.range(100), path, 3)
    assert file_manifest(spark, path, ".parquet").count() == 3
    assert spark.read.parquet(path).count() == 100


def test_tasks_that_write_n_files_read_no_shuffled_rows(spark):
    path, group = f"{run_dir(spark, 'nfiles')}/t", "write three files"
    spark.sparkContext.setJobGroup(group, group)
    try:
        write_n_files(spark.range(0, 1000, 1, 4), path, 3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = tracker.getJobInfo(max(tracker.getJobIdsForGroup(group))).stageIds
    assert [tracker.getStageInfo(s).numTasks for s in stages] == [3]
    sizes = [spark.read.parquet(f).count() for f in spark.read.parquet(path).inputFiles()]
    assert len(sizes) == 3 and sum(sizes) == 1000 and max(sizes) - min(sizes) < 20


def test_replay_resumes_after_last_batch(spark):
    folder = data_dir("sf0.01")
    contracts, ups = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "contract_updates")
    state = f"{run_dir(spark, 'replay')}/state"
    assert updates.replay_updates(spark, contracts, ups, state, stop_after=7) is None
    resumed = _bag(updates.replay_updates(spark, contracts, ups, state))
    fresh = _bag(updates.replay_updates(spark, contracts, ups, f"{run_dir(spark, 'replay')}/state"))
    assert resumed == fresh
    progress = [r.BATCH_ID for r in spark.read.parquet(f"{state}/progress").collect()]
    assert sorted(progress) == sorted(set(progress))


def test_replay_ignores_leftovers_of_an_interrupted_run(spark):
    folder = data_dir("sf0.01")
    contracts, ups = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "contract_updates")
    state, clean = f"{run_dir(spark, 'replay')}/state", f"{run_dir(spark, 'replay')}/state"
    for batch in (3, 12, 21):  # half-written changes of batches that were never recorded
        contracts.limit(5).write.parquet(f"{state}/changes/{batch}")
    contracts.limit(5).write.parquet(f"{state}/contracts/21")
    assert updates.replay_updates(spark, contracts, ups, state, stop_after=7) is None
    resumed = updates.replay_updates(spark, contracts, ups, state)
    assert _bag(resumed) == _bag(updates.replay_updates(spark, contracts, ups, clean))
    assert _bag(updates.replay_updates(spark, contracts, ups, state)) == _bag(resumed)


def test_apply_updates_is_idempotent(spark):
    folder = data_dir("sf0.01")
    contracts, ups = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "contract_updates")
    once = updates.apply_updates(contracts, ups)
    path = f"{run_dir(spark, 'merge')}/once"
    write_parquet(once, path)
    assert _bag(updates.apply_updates(read_parquet(spark, path), ups)) == _bag(read_parquet(spark, path))


def test_upsert_strict_leaves_target_on_bad_updates(spark):
    contracts = spark.createDataFrame([(1, 1, 1, "I", "A", 1.0, None)], "CONTRACTNO bigint, CUSTID bigint, BRID bigint, CUSTTYPE string, STATUS string, AMOUNT double, CREATEDATE timestamp_ntz")
    bad = contracts.unionByName(contracts)
    target = f"{run_dir(spark, 'upsert')}/t"
    with pytest.raises(ValueError):
        updates.upsert_strict(contracts, bad, target)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(target).count()


def test_enrichment_row_law(spark):
    folder = data_dir("odd")
    contracts, customers = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")
    n = contracts.count()
    matches = customers.groupBy("CUSTID").count()
    extra = contracts.join(matches, "CUSTID").agg(F.sum(F.col("count") - 1)).first()[0] or 0
    assert C.enrich_contracts(contracts, customers).count() == n + extra
    assert C.run_enrich_dedup_customers(spark, folder).count() == n
    assert C.run_enrich_dedup_customers(spark, folder).select("CONTRACTNO").distinct().count() == n


def test_price_history_ignores_older_responses(spark):
    responses = read_source_table(spark, data_dir("sf0.01"), "chart_responses")
    full = _bag(prices.merged_history(responses))
    newest = responses.agg(F.max("requested_at")).first()[0]
    older = responses.where(F.col("requested_at") < newest)
    assert _bag(prices.merged_history(responses.unionByName(older))) == full


def test_file_manifest_skips_markers_checksums_and_attempts(spark):
    import os

    path = f"{run_dir(spark, 'manifest')}/t"
    write_n_files(spark.range(30), path, 2)
    # A leftover attempt of an unfinished write, made up for the test.
    os.makedirs(f"{path}/_temporary/0", exist_ok=True)
    with open(f"{path}/_temporary/0/part-9.parquet", "w") as fh:
        fh.write("partial")
    names = [os.path.basename(r.path) for r in file_manifest(spark, path, ".parquet").collect()]
    assert len(names) == 2 and all(n.startswith("part-") and n.endswith(".parquet") for n in names)
    everything = [os.path.basename(r.path) for r in file_manifest(spark, path).collect()]
    assert not any(n.startswith(("_", ".")) for n in everything)
