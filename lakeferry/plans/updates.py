"""Incremental loads: change extracts, upserts and day-partition backfills.

Daily change extracts carry whole new rows of changed or created contracts.
Merging keeps, per contract number, the winning change and leaves every other
contract as it was; all winners are computed by partial aggregates, and the
merge itself is one anti-join plus a union, so a rerun with the same inputs
writes the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.calendar import local_day
from lakeferry.operators.merge import latest_per_key, unique_winner_per_key, upsert, validate_unique_keys
from lakeferry.plans.contracts import AS_OF, CONTRACT_COLUMNS, clean_text, enrich_contracts
from lakeferry.plans.loads import ENRICHED_TABLE, load_contracts, split_fit
from lakeferry.session import run_dir
from lakeferry.sinks.files import write_parquet, write_partitioned
from lakeferry.sinks.tables import save_bucketed
from lakeferry.sinks.warehouse import LakeWarehouse
from lakeferry.sources.files import read_if_present, read_parquet, read_source_table

VALUE_COLUMNS = ["CUSTID", "BRID", "CUSTTYPE", "STATUS", "AMOUNT", "CREATEDATE"]


def quarantine_null_keys(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updates with a contract number, updates without one)."""
    return updates.where(F.col("CONTRACTNO").isNotNull()), updates.where(F.col("CONTRACTNO").isNull())


def winning_updates(updates: DataFrame, order: list[tuple[str, str]]) -> DataFrame:
    """Per contract, the update with the greatest ``order``; distinct rows tying fail the job."""
    return unique_winner_per_key(updates, "CONTRACTNO", order, VALUE_COLUMNS).select(*CONTRACT_COLUMNS)


def apply_updates(contracts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge all change extracts: the latest change (UPDATED_AT, then BATCH_ID) per contract wins."""
    keyed, _ = quarantine_null_keys(updates)
    winners = winning_updates(keyed, [("UPDATED_AT", "ts"), ("BATCH_ID", "num")])
    return upsert(contracts.select(*CONTRACT_COLUMNS), winners, ["CONTRACTNO"])


def apply_updates_bucketed(spark: SparkSession, table: str, updates: DataFrame, new_table: str, path: str, buckets: int) -> DataFrame:
    """Merge change extracts into a catalog table bucketed by ``CONTRACTNO``.

    The table's rows are matched against the winners bucket by bucket, so the
    large side is read in place and only the winners are shuffled.  The merge
    is written as ``new_table`` (a table cannot be overwritten while it is
    read), bucketed the same way for the next run.
    """
    merged = apply_updates(spark.table(table), updates)
    return save_bucketed(merged, new_table, "CONTRACTNO", buckets, path)


def run_apply_updates(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge the change extracts into contracts and replace the merged copy in ``work``.

    Without ``work`` the run gets a new folder below the shared one.
    """
    contracts = read_source_table(spark, folder, "contracts")
    updates = read_source_table(spark, folder, "contract_updates")
    work = work or run_dir(spark, "contracts_merge")
    keyed, nulls = quarantine_null_keys(updates)
    write_parquet(nulls, f"{work}/quarantine")
    write_parquet(apply_updates(contracts, keyed), f"{work}/contracts")
    return read_parquet(spark, f"{work}/contracts")


# ---------------------------------------------------------------- batch replay


def _last(spark: SparkSession, path: str) -> int:
    """The greatest BATCH_ID recorded at ``path``, or 0."""
    recorded = read_if_present(spark, path)
    return (recorded.agg(F.max("BATCH_ID")).first()[0] or 0) if recorded is not None else 0


def _record(spark: SparkSession, path: str, batch: int) -> None:
    spark.createDataFrame([(batch,)], "BATCH_ID int").write.mode("append").parquet(path)


def replay_updates(spark: SparkSession, contracts: DataFrame, updates: DataFrame, state: str, stop_after: int | None = None) -> DataFrame | None:
    """Apply change extracts in ascending ``BATCH_ID``, each once, resumable.

    Per batch, the winning change of each contract is the row with the greatest
    ``UPDATED_AT`` (exact copies once; distinct rows tying fail).  The winners replace
    whatever an interrupted run left at ``<state>/changes/<batch>``, and only then is
    the batch recorded in ``<state>/progress``; a restart goes on after the last
    recorded one.

    Once all batches are in, the changes since the last complete table are merged
    into it and written as a new version, so no run reads old changes again.
    ``stop_after`` applies batches up to that id and returns ``None``.
    """
    done = _last(spark, f"{state}/progress")
    pending = updates.where(F.col("BATCH_ID") > done)
    if stop_after is not None:
        pending = pending.where(F.col("BATCH_ID") <= stop_after)
    batches = sorted(r.BATCH_ID for r in pending.select("BATCH_ID").distinct().collect())  # one per day
    keyed, nulls = quarantine_null_keys(pending)
    write_partitioned(nulls, f"{state}/quarantine", ["BATCH_ID"])
    # Kept apart by batch, so that each turn reads its own rows only.
    write_partitioned(keyed, f"{state}/pending", ["BATCH_ID"])
    for batch in batches:
        own = read_parquet(spark, f"{state}/pending").where(F.col("BATCH_ID") == batch)
        write_parquet(winning_updates(own, [("UPDATED_AT", "ts")]), f"{state}/changes/{batch}")
        _record(spark, f"{state}/progress", batch)
    if stop_after is not None:
        return None
    return _merged_version(spark, contracts, state)


def _merged_version(spark: SparkSession, contracts: DataFrame, state: str) -> DataFrame:
    """The table after every recorded batch, built from its last complete version."""
    version = _last(spark, f"{state}/versions")
    table = read_parquet(spark, f"{state}/contracts/{version}") if version else contracts.select(*CONTRACT_COLUMNS)
    progress = read_if_present(spark, f"{state}/progress")
    new = [] if progress is None else sorted({r.BATCH_ID for r in progress.where(F.col("BATCH_ID") > version).collect()})
    if not new:
        return table
    changes = reduce(DataFrame.unionByName, (read_parquet(spark, f"{state}/changes/{b}").withColumn("BATCH_ID", F.lit(b)) for b in new))
    last = latest_per_key(changes, ["CONTRACTNO"], [F.col("BATCH_ID")]).select(*CONTRACT_COLUMNS)
    write_parquet(upsert(table, last, ["CONTRACTNO"]), f"{state}/contracts/{new[-1]}")
    _record(spark, f"{state}/versions", new[-1])
    return read_parquet(spark, f"{state}/contracts/{new[-1]}")


def run_replay_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts after applying the change extracts batch by batch, resumably."""
    contracts = read_source_table(spark, folder, "contracts")
    updates = read_source_table(spark, folder, "contract_updates")
    work = run_dir(spark, "contracts_replay")
    return replay_updates(spark, contracts, updates, f"{work}/state")


# ---------------------------------------------------------------- history and warehouse


def version_history(contracts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every contract with the time it was valid, late changes in their place.

    The contracts row comes first, open at its start; each change begins a version at
    its ``UPDATED_AT``.  Of changes at one time the greatest ``BATCH_ID`` counts, and
    distinct rows tying there fail the job.
    """
    keyed, _ = quarantine_null_keys(updates)
    at = keyed.withColumn("change", F.struct("CONTRACTNO", "UPDATED_AT"))
    changes = unique_winner_per_key(at, "change", [("BATCH_ID", "num")], CONTRACT_COLUMNS)
    columns = [*CONTRACT_COLUMNS, "valid_from", "BATCH_ID"]
    first = contracts.withColumns({"valid_from": F.lit(None).cast("timestamp_ntz"), "BATCH_ID": F.lit(None).cast("int")})
    versions = first.select(*columns).union(changes.withColumn("valid_from", F.col("change.UPDATED_AT")).select(*columns))
    order = Window.partitionBy("CONTRACTNO").orderBy("valid_from")
    return versions.select(
        "CONTRACTNO",
        F.row_number().over(order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "BATCH_ID",
        *VALUE_COLUMNS,
    )


def run_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The change history of every contract; changes without a contract number are quarantined."""
    contracts, updates = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "contract_updates")
    write_parquet(quarantine_null_keys(updates)[1], f"{run_dir(spark, 'version_history')}/quarantine")
    return version_history(contracts, updates)


def book_daily(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Number and amount of contracts per branch and status as they stood at the end of each day from ``first`` to ``last``.

    A version counts on every day that ends while it is valid and after the contract was
    created.  Codes are cleaned after a first total by their raw forms, of which there are few.
    """
    # The first day that ends after a time is that time's own day.
    begins = F.greatest(F.to_date("valid_from"), F.to_date("CREATEDATE"), F.lit(first))
    # A version that begins exactly at midnight isn't valid yet when the day before ends.
    ends = F.least(F.date_sub(F.to_date("valid_to"), 1), F.lit(last))
    days = F.when(begins <= ends, F.sequence(begins, ends))
    raw = versions.select(F.explode(days).alias("day"), "BRID", "STATUS", "AMOUNT").groupBy("day", "BRID", "STATUS")
    totals = raw.agg(F.count("*").alias("n"), F.sum("AMOUNT").alias("amount")).withColumn("STATUS", clean_text(F.col("STATUS"), upper=True))
    return totals.groupBy("day", "BRID", "STATUS").agg(F.sum("n").alias("n_contracts"), F.sum("amount").alias("total_amount"))


def run_book_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The contract book at the end of each day that has a change extract."""
    return book_daily(run_version_history(spark, folder), dt.date(2024, 8, 1), dt.date(2024, 8, 21))


def load_changes(spark: SparkSession, updates: DataFrame, customers: DataFrame, lake: str, warehouse) -> DataFrame:
    """Bring the enriched warehouse table up to date, replacing the rows of changed contracts only.

    Everything is staged in ``lake`` before the table is touched, so changes that tie
    leave it as it was, and repeating the load changes nothing.  Rows that don't fit
    the table's types are quarantined, and the contract's old rows go all the same.
    """
    keyed, nulls = quarantine_null_keys(updates)
    write_parquet(nulls, f"{lake}/null_keys")
    write_parquet(winning_updates(keyed, [("UPDATED_AT", "ts"), ("BATCH_ID", "num")]), f"{lake}/changes")
    changes = read_parquet(spark, f"{lake}/changes")
    write_parquet(enrich_contracts(changes, customers, AS_OF), f"{lake}/changes_enriched")
    fit, unfit = split_fit(read_parquet(spark, f"{lake}/changes_enriched"))
    write_parquet(unfit, f"{lake}/unfit")
    kept = warehouse.read(ENRICHED_TABLE).join(changes.select("CONTRACTNO"), "CONTRACTNO", "left_anti")
    write_parquet(kept.select(*fit.columns).union(fit), f"{lake}/contracts_current")
    warehouse.replace(ENRICHED_TABLE, read_parquet(spark, f"{lake}/contracts_current"))
    return warehouse.read(ENRICHED_TABLE)


def run_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh of a new warehouse table, then all change extracts applied to it."""
    contracts, customers = read_source_table(spark, folder, "contracts"), read_source_table(spark, folder, "customers")
    lake, warehouse = run_dir(spark, "lake"), LakeWarehouse(spark, run_dir(spark, "warehouse"))
    load_contracts(spark, contracts, customers, lake, warehouse, "replace")
    return load_changes(spark, read_source_table(spark, folder, "contract_updates"), customers, lake, warehouse)


# ---------------------------------------------------------------- strict upsert


def upsert_strict(contracts: DataFrame, updates: DataFrame, target: str) -> None:
    """Validate ``updates`` (no null or repeated keys), then write the upsert to ``target``.

    Validation runs before anything is written, so a bad batch leaves every
    existing dataset untouched; ``target`` must be a new location.
    """
    validate_unique_keys(updates, ["CONTRACTNO"])
    write_parquet(upsert(contracts.select(*CONTRACT_COLUMNS), updates.select(*CONTRACT_COLUMNS), ["CONTRACTNO"]), target)


# ---------------------------------------------------------------- backfill


def clear_partitions(spark: SparkSession, path: str, schema, part_col: str, values: list) -> None:
    """Empty the listed partitions of a partitioned Parquet dataset.

    Spark overwrites a static partition with the (empty) query result, which
    removes that partition's old files and nothing else.
    """
    if not values:
        return
    table = f"backfill_target_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != part_col)
    part_type = schema[part_col].dataType.simpleString()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `{part_col}` {part_type}) USING parquet PARTITIONED BY (`{part_col}`) LOCATION '{path}'")
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != part_col)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{part_col}` = {part_type} '{v}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _days(rows: DataFrame | None, day_col: str, start: dt.date, end: dt.date) -> set[dt.date]:
    """The days of the range that have rows."""
    if rows is None:
        return set()
    return {r[0] for r in rows.where(F.col(day_col).between(F.lit(start), F.lit(end))).select(day_col).distinct().collect()}


def backfill(spark: SparkSession, rows: DataFrame, path: str, day_col: str, start: dt.date, end: dt.date) -> None:
    """Recompute ``[start, end]`` days of a dataset partitioned by ``day_col``.

    Days with rows are replaced by dynamic partition overwrite; days in the
    range that now have none are emptied; days outside the range are never
    touched.  Rerunning with the same rows changes nothing.
    """
    in_range = rows.where(F.col(day_col).between(F.lit(start), F.lit(end)))
    before = _days(read_if_present(spark, path), day_col, start, end)
    write_partitioned(in_range, path, [day_col])
    # The join feeding ``rows`` is pruned here: only a left-side column is needed.
    emptied = before - _days(rows, day_col, start, end) if before else set()
    clear_partitions(spark, path, in_range.schema, day_col, sorted(d.isoformat() for d in emptied))


def run_backfill_daily(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 3, 1), end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Backfill March 2024 of the enriched contracts, partitioned by local creation day."""
    contracts = read_source_table(spark, folder, "contracts")
    customers = read_source_table(spark, folder, "customers")
    rows = enrich_contracts(contracts, customers, AS_OF).withColumn("ds", local_day(F.col("CREATEDATE")))
    path = f"{run_dir(spark, 'lake')}/contracts_by_day"
    backfill(spark, rows, path, "ds", start, end)
    return spark.read.parquet(path)
