"""Price requests against the health of the quote endpoint that serves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.asof import last_before
from lakeferry.plans.api_health import QUOTE_API, api_ok, outages
from lakeferry.plans.prices import normalized_symbol, with_outcome
from lakeferry.sources.files import read_source_table


def requests_last_check(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each price request with the last check of the quote endpoint before it, and whether that reported ready."""
    requests = responses.select("response_id", "symbol", "requested_at").dropDuplicates(["response_id"])
    checks = api_ok(payloads.where(F.col("api") == QUOTE_API)).select("checked_at", "payload_id", F.col("ok").alias("ready"))
    return last_before(requests, checks, "requested_at", "checked_at", ["payload_id"]).select(*requests.columns, "last.payload_id", "last.checked_at", "last.ready")


def outage_requests(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each outage of the quote endpoint with its price requests, and the symbols that got no document during it.

    Outages don't overlap, so a request can only fall into the last one that began before it.
    """
    down = outages(payloads.where(F.col("api") == QUOTE_API)).select("first_payload_id", "started_at", "ended_at")
    requests = with_outcome(responses.dropDuplicates(["response_id"])).select(
        "requested_at", normalized_symbol(F.col("symbol")).alias("symbol"), (F.col("outcome") == "doc").alias("has_doc")
    )
    placed = last_before(requests, down, "requested_at", "started_at", ["first_payload_id"])
    during = placed.where(F.col("last.ended_at").isNull() | (F.col("requested_at") < F.col("last.ended_at")))
    symbols = during.groupBy("last.first_payload_id", "symbol").agg(
        F.count("*").alias("n"), F.count_if(~F.col("has_doc")).alias("no_doc"), F.bool_or("has_doc").alias("served")
    )
    per_outage = symbols.groupBy("first_payload_id").agg(
        F.sum("n").alias("n_requests"),
        F.sum("no_doc").alias("n_no_doc"),
        F.array_sort(F.collect_list(F.when(~F.col("served"), F.col("symbol")))).alias("refetch"),
    )
    none = {"n_requests": F.lit(0), "n_no_doc": F.lit(0), "refetch": F.array().cast("array<string>")}
    return down.join(per_outage, "first_payload_id", "left").select(*down.columns, *(F.coalesce(c, empty).alias(c) for c, empty in none.items()))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_source_table(spark, folder, "chart_responses"), read_source_table(spark, folder, "api_payloads")


def run_requests_last_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the quote endpoint was known to be ready at each price request."""
    return requests_last_check(*_tables(spark, folder))


def run_outage_requests(spark: SparkSession, folder: str) -> DataFrame:
    """What was asked for during each outage of the quote endpoint, and what to fetch again."""
    return outage_requests(*_tables(spark, folder))
