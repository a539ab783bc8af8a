"""Physical plans: pruning and pushdown reach the scans, aggregates combine map-side, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lakeferry.plans import api_health, contracts as C, prices
from lakeferry.session import run_dir
from lakeferry.sinks.files import write_partitioned
from lakeferry.sources.files import read_source_table
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_reads_only_needed_columns(spark):
    folder = data_dir("sf0.01")
    text = plan(C.enrich_contracts(read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("BRID" not in s and "STATUS" not in s and "CUSTTYPE" not in s for s in schemas)


def test_aggregates_are_partial(spark):
    text = plan(C.run_customer_totals(spark, data_dir("sf0.01")))
    assert "partial_count" in text and "partial_sum" in text
    text = plan(C.run_dedup_customers(spark, data_dir("sf0.01")))
    assert "partial_max" in text and "Window" not in text


def test_top_customers_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan(C.run_top_customers(spark, data_dir("sf0.01")))


def test_day_partitions_are_pruned(spark):
    path = f"{run_dir(spark, 'plans')}/by_day"
    rows = read_source_table(spark, data_dir("sf0.001"), "contracts").withColumn("ds", F.col("CREATEDATE").cast("date"))
    write_partitioned(rows, path, ["ds"])
    text = plan(spark.read.parquet(path).where(F.col("ds") == F.lit("2024-03-05").cast("date")))
    assert "PartitionFilters: [isnotnull(ds" in text


@pytest.mark.parametrize(
    "job",
    [C.run_enrich_keep_all, C.run_quarantine, prices.run_flatten, prices.run_history_merge, prices.run_moving_average, api_health.run_geo_choice_hourly],
)
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_bucketed_merge_reads_the_target_in_place(spark):
    import uuid

    from lakeferry.plans import updates as U
    from lakeferry.sinks.tables import bucket_count, save_bucketed

    folder = data_dir("sf0.01")
    contracts = read_source_table(spark, folder, "contracts")
    changes = read_source_table(spark, folder, "contract_updates")
    work = run_dir(spark, "bucketed")
    name = f"contracts_{uuid.uuid4().hex[:8]}"
    save_bucketed(contracts, name, "CONTRACTNO", 8, f"{work}/v1")
    assert bucket_count(spark, name) == 8
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = U.upsert(spark.table(name), U.winning_updates(changes.where(F.col("CONTRACTNO").isNotNull()), [("UPDATED_AT", "ts"), ("BATCH_ID", "num")]), ["CONTRACTNO"])
        text = plan(merged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = text.split("\n\n")[0]
    # The target's scan feeds the anti-join directly: no exchange between them.
    between = tree.split("SortMergeJoin LeftAnti")[1].split("Scan parquet spark_catalog.default." + name)[0]
    assert "Exchange" not in between
    assert "Bucketed: true" in text
    out = U.apply_updates_bucketed(spark, name, changes, f"{name}_v2", f"{work}/v2", 8)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in U.apply_updates(contracts, changes).collect())


@pytest.mark.parametrize("job", [prices.run_flatten, prices.run_history_merge, prices.run_meta_fields, api_health.run_country_ok, api_health.run_finance_ok])
def test_bodies_are_parsed_once(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert not any("parse_json" in line.lower() or "parsejson" in line.lower() for line in filters)
    assert text.lower().count("tryparsejson") + text.lower().count("try_parse_json") <= 3
