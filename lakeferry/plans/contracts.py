"""The contracts flow: enrich core-banking contracts with their customers.

Contracts are left-joined to customers on ``CUSTID``; a missing editor
becomes ``UNKNOWN`` and a missing modification time the run time; the code
columns both sides carry (``BRID``, ``CUSTTYPE``, ``STATUS``) are dropped.
The rest of the module profiles, validates and reports on the same tables.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeferry.functions.calendar import local_day, month_start
from lakeferry.operators.aggregate import partition_profile, preview, row_counts, union_parts
from lakeferry.operators.columns import drop_columns
from lakeferry.operators.intervals import assign_daily_intervals, assign_fixed_intervals
from lakeferry.operators.joins import DEFAULT_HOT_ROWS, clashing_columns, left_join
from lakeferry.operators.merge import latest_per_key
from lakeferry.operators.nulls import fill_nulls, fill_timestamp
from lakeferry.plans.publish import publish_if_passed
from lakeferry.session import run_dir
from lakeferry.sinks.files import read_legacy_parquet, write_n_files, write_parquet
from lakeferry.sources.files import file_manifest, read_parquet, read_source_table

# Run time the runners use for missing modification times, so that reruns
# give identical rows.  Transforms default to the current time instead.
AS_OF = dt.datetime(2024, 8, 22, 0, 0, 0)
# Code columns present on both sides of the join; they are not loaded.
CLASHING_CODES = ["BRID", "CUSTTYPE", "STATUS"]
AUDIT_DEFAULTS = {"USERMODIFY": "UNKNOWN"}
ENRICHED_COLUMNS = ["CUSTID", "CONTRACTNO", "AMOUNT", "CREATEDATE", "FULLNAME", "USERMODIFY", "MODIFYDATE"]
CONTRACT_COLUMNS = ["CONTRACTNO", "CUSTID", "BRID", "CUSTTYPE", "STATUS", "AMOUNT", "CREATEDATE"]
SOURCE_TABLES = ["contracts", "customers", "contract_updates", "chart_responses", "api_payloads", "lake_objects", "watchlist"]
TWO_HOURS = 2 * 3600
# Values before this are placeholders of a legacy system, not real dates.
LEGACY_CUTOFF = "1900-01-01 00:00:00"


# ---------------------------------------------------------------- transforms


def enrich_contracts(
    contracts: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime | None = None,
    drop: list[str] | None = CLASHING_CODES,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Left-join contracts to customers and apply the audit defaults.

    ``as_of`` fills missing modification times; by default it is the
    current time, read once on the driver so every row gets the same value.

    With ``drop=None`` every column of both sides is kept; those of customers
    whose names contracts have too are called ``CUSTOMER_<name>``.
    """
    if drop is None:
        clashes = clashing_columns(contracts, customers, "CUSTID")
        customers = customers.withColumnsRenamed({c: f"CUSTOMER_{c}" for c in clashes})
    else:
        contracts, customers = drop_columns(contracts, drop), drop_columns(customers, drop)
    joined = left_join(contracts, customers, "CUSTID", hot_rows=hot_rows)
    filled = fill_timestamp(fill_nulls(joined, AUDIT_DEFAULTS), "MODIFYDATE", as_of or dt.datetime.now())
    return filled.select(*ENRICHED_COLUMNS) if drop is not None else filled


def dedup_customers(customers: DataFrame) -> DataFrame:
    """One customer per ``CUSTID``: the latest ``MODIFYDATE`` (nulls lowest), then the last ``FULLNAME``."""
    return latest_per_key(customers, ["CUSTID"], [F.col("MODIFYDATE"), F.col("FULLNAME")])


# Unicode white space.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def clean_text(text: Column, upper: bool = False) -> Column:
    """A text composed (Unicode form C), with single inner spaces and none around it, null if nothing is left.

    Spark has no function for composing, so that step runs in Python, a batch at a time.
    """
    composed = _composed(F.upper(text) if upper else text)
    return F.nullif(F.trim(F.regexp_replace(composed, WHITE_SPACE, " ")), F.lit(""))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with texts that compare equal if they only differ in spacing or accent encoding.

    Codes are upper-cased as well.
    """
    changed = {"FULLNAME": False, "CUSTTYPE": True, "STATUS": True, "USERMODIFY": False}
    return customers.select(*(clean_text(F.col(c), changed[c]).alias(c) if c in changed else F.col(c) for c in customers.columns))


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """``CUSTID`` values held by two or more customer rows, with their row count."""
    return customers.groupBy("CUSTID").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


def enrich_fanout(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Contracts by how many customers their key matches, and the rows each class yields.

    Both sides are counted per key first, so the join meets every key once.
    """
    held = contracts.groupBy("CUSTID").agg(F.count(F.lit(1)).alias("n_held"))
    matches = customers.where(F.col("CUSTID").isNotNull()).groupBy("CUSTID").agg(F.count(F.lit(1)).alias("n_match"))
    n = F.coalesce(F.col("n_match"), F.lit(0))
    match_class = (
        F.when(F.col("CUSTID").isNull(), F.lit("null_key"))
        .when(n == 0, F.lit("unmatched"))
        .when(n == 1, F.lit("one"))
        .otherwise(F.lit("many"))
    )
    return (
        held.join(matches, "CUSTID", "left")
        .groupBy(match_class.alias("match_class"))
        .agg(F.sum("n_held").alias("n_contracts"), F.sum(F.col("n_held") * F.greatest(n, F.lit(1))).alias("n_output_rows"))
    )


def customer_totals(contracts: DataFrame) -> DataFrame:
    """Contract count and summed amount per ``CUSTID`` (null ids form one group)."""
    return contracts.groupBy("CUSTID").agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("AMOUNT").alias("total_amount"))


def top_customers(contracts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ids with the largest summed amount, ties by id; ranked from 1."""
    totals = (
        contracts.where(F.col("CUSTID").isNotNull() & F.col("AMOUNT").isNotNull())
        .groupBy("CUSTID")
        .agg(F.sum("AMOUNT").alias("total_amount"))
    )
    order = [F.col("total_amount").desc(), F.col("CUSTID").asc()]
    best = totals.orderBy(*order).limit(n)
    # The window runs over the n rows left after the top-k, not the table.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "CUSTID", "total_amount")


def totals_all_levels(contracts: DataFrame) -> DataFrame:
    """Contract count and amount for every combination of branch, customer type and status, with all subtotals.

    ``level`` names the columns totalled by, which tells a null value from a subtotal.
    Codes are cleaned after a first total by their raw forms, of which there are few.
    """
    by = ["BRID", "CUSTTYPE", "STATUS"]
    raw = contracts.groupBy(*by).agg(F.count("*").alias("n"), F.sum("AMOUNT").alias("amount"))
    clean = raw.select("BRID", *(clean_text(F.col(c), upper=True).alias(c) for c in by[1:]), "n", "amount")
    totals = clean.cube(*by).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in by)).alias("level"),
        F.sum("n").alias("n_contracts"),
        F.sum("amount").alias("total_amount"),
    )
    return totals.select("level", *by, "n_contracts", "total_amount")


def daily_totals(contracts: DataFrame) -> DataFrame:
    """Count, null-amount count and amount per local creation day."""
    return contracts.groupBy(local_day(F.col("CREATEDATE")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if(F.col("AMOUNT").isNull()).alias("n_amount_null"),
        F.sum("AMOUNT").alias("total_amount"),
    )


def monthly_distinct_customers(contracts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per local creation month (HyperLogLog++)."""
    return (
        contracts.where(F.col("CREATEDATE").isNotNull() & F.col("CUSTID").isNotNull())
        .groupBy(month_start(local_day(F.col("CREATEDATE"))).alias("month"))
        .agg(F.approx_count_distinct("CUSTID", rsd).alias("n_customers"))
    )


def normalized_code(c: str):
    """A keyed-in code compared without case or surrounding white space."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def amount_quantiles(contracts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the amount per normalised customer type."""
    q = F.percentile_approx("AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (
        contracts.where(F.col("AMOUNT").isNotNull())
        .groupBy(normalized_code("CUSTTYPE").alias("custtype"))
        .agg(q.alias("q"))
        .select("custtype", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def two_hour_counts(contracts: DataFrame) -> DataFrame:
    """Contracts and amount per two-hour local interval."""
    tagged = assign_fixed_intervals(contracts, "CREATEDATE", TWO_HOURS)
    return tagged.groupBy("interval_start", "interval_end").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.sum("AMOUNT").alias("total_amount")
    )


def quarantine_rules(contracts: DataFrame, customers: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per contract and validation rule it breaks."""
    known = customers.where(F.col("CUSTID").isNotNull()).groupBy("CUSTID").agg(F.lit(True).alias("__known"))
    checked = left_join(contracts.select("CUSTID", "CONTRACTNO", "AMOUNT", "CREATEDATE"), known, "CUSTID", hot_rows=hot_rows)
    rules = F.array(
        F.when(F.col("CUSTID").isNull(), F.lit("null_custid")),
        F.when(F.col("CUSTID").isNotNull() & F.col("__known").isNull(), F.lit("unknown_custid")),
        F.when(F.col("AMOUNT").isNull(), F.lit("null_amount")),
        F.when(F.col("AMOUNT") < 0, F.lit("negative_amount")),
        F.when(F.col("CREATEDATE").isNull(), F.lit("null_createdate")),
        F.when(F.col("CREATEDATE") < F.lit(LEGACY_CUTOFF).cast("timestamp_ntz"), F.lit("legacy_createdate")),
    )
    return checked.select("CONTRACTNO", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def late_update_rows(updates: DataFrame, first_day: str = "2024-08-01") -> DataFrame:
    """Per change extract: rows, rows changed before the extract's day, and the largest lag."""
    batch_day = F.date_add(F.lit(first_day).cast("date"), F.col("BATCH_ID") - 1)
    lag = F.datediff(F.col("batch_day"), local_day(F.col("UPDATED_AT")))
    late = lag > 0
    return (
        updates.withColumn("batch_day", batch_day)
        .groupBy("BATCH_ID", "batch_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(late).alias("n_late"),
            F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
        )
    )


def contract_rows(contracts: DataFrame, updates: DataFrame) -> DataFrame:
    """The base extract and the change extracts as one bag of contract rows, tagged by source."""
    return union_parts(
        [
            contracts.select(*CONTRACT_COLUMNS, F.lit("contracts").alias("source")),
            updates.select(*CONTRACT_COLUMNS, F.lit("contract_updates").alias("source")),
        ]
    )


def stage_checks(staged: DataFrame, contracts: DataFrame) -> DataFrame:
    """Key checks over a staged enrichment: ``(check, n_failed)``, one aggregation per input."""
    s = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("CONTRACTNO").isNull()).alias("null_keys"),
        F.count("CONTRACTNO").alias("keyed"),
        F.count_distinct("CONTRACTNO").alias("distinct_keys"),
    )
    src = contracts.agg(F.count(F.lit(1)).alias("source_rows"))
    measures = ["rows", "null_keys", "keyed", "distinct_keys", "source_rows"]
    both = s.unionByName(src, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in measures])
    return both.select(
        F.inline(
            F.array(
                F.struct(F.lit("contractno_not_null").alias("check"), F.col("null_keys").alias("n_failed")),
                F.struct(F.lit("contractno_unique").alias("check"), (F.col("keyed") - F.col("distinct_keys")).alias("n_failed")),
                F.struct(F.lit("row_count_matches").alias("check"), F.abs(F.col("rows") - F.col("source_rows")).alias("n_failed")),
            )
        )
    )


# ------------------------------------------------------------------- runners


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_source_table(spark, folder, n) for n in names]


def run_enrich(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Enrich contracts and replace the staged enriched dataset in ``lake``; return the staged copy.

    Without ``lake`` the run gets a new folder below the shared one.
    """
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    target = f"{lake or run_dir(spark, 'lake')}/contracts_enriched"
    write_parquet(enrich_contracts(contracts, customers, AS_OF), target)
    return read_parquet(spark, target)


def run_enrich_keep_all(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of the enrichment keeping every column of both sides."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    return enrich_contracts(contracts, customers, AS_OF, drop=None)


def run_dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customer row per CUSTID, the most recently modified, so joins cannot multiply contracts."""
    (customers,) = _tables(spark, folder, "customers")
    return dedup_customers(customers)


def run_enrich_dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment against de-duplicated customers: exactly one row per contract."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    return enrich_contracts(contracts, dedup_customers(customers), AS_OF)


def run_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with cleaned names and codes."""
    (customers,) = _tables(spark, folder, "customers")
    return clean_customers(customers)


def run_duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids held by more than one row, which would multiply contracts in the join."""
    (customers,) = _tables(spark, folder, "customers")
    return duplicate_customer_ids(customers)


def run_enrich_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts by how many customers their id matches, with the rows each class adds to the enrichment."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    return enrich_fanout(contracts, customers)


def run_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Contract count and summed amount per customer id (null ids form one group)."""
    (contracts,) = _tables(spark, folder, "contracts")
    return customer_totals(contracts)


def run_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer ids with the largest total contract amount."""
    (contracts,) = _tables(spark, folder, "contracts")
    return top_customers(contracts)


def run_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Contract totals by branch, customer type and status, with every subtotal and the grand total."""
    return totals_all_levels(read_source_table(spark, folder, "contracts"))


def run_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Contract count, null amounts and summed amount per local creation day."""
    (contracts,) = _tables(spark, folder, "contracts")
    return daily_totals(contracts)


def run_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers with contracts created in each local month."""
    (contracts,) = _tables(spark, folder, "contracts")
    return monthly_distinct_customers(contracts)


def run_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per customer type."""
    (contracts,) = _tables(spark, folder, "contracts")
    return amount_quantiles(contracts)


def run_two_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts and amount per two-hour local interval, for intraday load monitoring."""
    (contracts,) = _tables(spark, folder, "contracts")
    return two_hour_counts(contracts)


def run_two_hour_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract tagged with the two-hour local interval holding its creation time."""
    (contracts,) = _tables(spark, folder, "contracts")
    return assign_fixed_intervals(contracts, "CREATEDATE", TWO_HOURS).select("CONTRACTNO", "interval_start", "interval_end")


def run_daily_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract tagged with its half-open local daily run interval."""
    (contracts,) = _tables(spark, folder, "contracts")
    return assign_daily_intervals(contracts, "CREATEDATE").select("CONTRACTNO", "CREATEDATE", "interval_start", "interval_end")


def run_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write contracts that break validation rules to a quarantine dataset and return it."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    path = f"{run_dir(spark, 'quarantine')}/contracts"
    write_parquet(quarantine_rules(contracts, customers), path)
    return read_parquet(spark, path)


def run_source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every raw input table."""
    return row_counts(spark, {n: read_source_table(spark, folder, n) for n in SOURCE_TABLES})


def run_extract_stage(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Copy contracts and customers whole into the lake; count the staged copies."""
    lake = lake or run_dir(spark, "lake")
    staged = {}
    for name in ("contracts", "customers"):
        path = f"{lake}/{name}"
        write_parquet(read_source_table(spark, folder, name), path)
        staged[name] = read_parquet(spark, path)
    return row_counts(spark, staged)


def run_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty contracts in contract-number order, values untruncated."""
    (contracts,) = _tables(spark, folder, "contracts")
    return preview(contracts, 20, ["CONTRACTNO"])


def run_legacy_timestamp_write(spark: SparkSession, folder: str) -> DataFrame:
    """Stage contracts with legacy-calendar INT96 timestamps and read them back."""
    (contracts,) = _tables(spark, folder, "contracts")
    path = f"{run_dir(spark, 'lake')}/contracts_legacy"
    write_parquet(contracts, path, rebase="LEGACY")
    return read_legacy_parquet(spark, path)


def run_contract_rows_union(spark: SparkSession, folder: str) -> DataFrame:
    """The base extract and the change extracts as one bag of rows, tagged by source."""
    contracts, updates = _tables(spark, folder, "contracts", "contract_updates")
    return contract_rows(contracts, updates)


def run_late_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per change extract, rows whose change time lies before the extract's own day."""
    (updates,) = _tables(spark, folder, "contract_updates")
    return late_update_rows(updates)


def run_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the enriched result and the rows in each."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    return partition_profile(enrich_contracts(contracts, customers, AS_OF))


def run_write_n_files(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Write the enrichment as ``n`` files; report the data files and rows found."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    path = f"{run_dir(spark, 'lake')}/contracts_enriched"
    write_n_files(enrich_contracts(contracts, customers, AS_OF), path, n)
    files = file_manifest(spark, path, ".parquet").select(F.lit(1).alias("f"), F.lit(0).alias("r"))
    rows = read_parquet(spark, path).select(F.lit(0).alias("f"), F.lit(1).alias("r"))
    return files.unionByName(rows).agg(F.sum("f").cast("bigint").alias("n_files"), F.sum("r").cast("bigint").alias("n_rows"))


def run_stage_check_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage the enrichment, check it, and replace ``target`` only when every check passes."""
    contracts, customers = _tables(spark, folder, "contracts", "customers")
    work = run_dir(spark, "publish")
    staging = f"{work}/staging"
    write_parquet(enrich_contracts(contracts, customers, AS_OF), staging)
    staged = read_parquet(spark, staging)
    return publish_if_passed(spark, staged, stage_checks(staged, contracts), f"{work}/checks", target or f"{work}/target")
