"""Endpoint health checks: which geolocation and quote endpoints answer usefully.

A geolocation response is useful when its JSON body names a non-empty
``country``; the quote endpoint is ready when ``finance.result`` is an
explicit JSON null.  Bodies are parsed once into VARIANT values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions import json as J
from lakeferry.functions.calendar import instant_utc_date, instant_utc_hour
from lakeferry.sources.files import read_source_table

QUOTE_API = "quote_health"


def with_tests(payloads: DataFrame) -> DataFrame:
    """Add ``__json`` (parsed body), ``country_ok`` and ``finance_ok``."""
    p = J.with_parsed(payloads, "body", "__json")
    return p.withColumn("country_ok", J.country_ok(F.col("__json"))).withColumn("finance_ok", J.finance_ok(F.col("__json")))


def api_ok(payloads: DataFrame) -> DataFrame:
    """Add ``ok``: the finance test for the quote endpoint, the country test otherwise."""
    t = with_tests(payloads)
    return t.withColumn("ok", F.when(F.col("api") == QUOTE_API, F.col("finance_ok")).otherwise(F.col("country_ok")))


def _passing(payloads: DataFrame, test: Callable[[Column], Column], value: Callable[[Column], Column]) -> DataFrame:
    """Payloads whose parsed body passes ``test``, with ``found``, a value taken from it.

    Exploding one value or none parses each body once; a filter would parse it again.
    """
    body = F.col("__json")
    found = F.when(test(body), F.array(value(body)))
    return J.with_parsed(payloads, "body", "__json").select(*payloads.columns, F.explode(found).alias("found"))


def country_ok_rows(payloads: DataFrame) -> DataFrame:
    """Checks passing the geolocation test, with the country as written."""
    return _passing(payloads, J.country_ok, lambda v: J.string_value(v, "$.country")).select(
        "payload_id", "api", "checked_at", F.col("found").alias("country")
    )


def finance_ok_rows(payloads: DataFrame) -> DataFrame:
    """Checks passing the quote-health test."""
    return _passing(payloads, J.finance_ok, lambda v: F.lit(True)).select("payload_id", "api", "checked_at")


def geo_choice_hourly(payloads: DataFrame) -> DataFrame:
    """Per UTC hour: endpoints with a useful answer (sorted) and the one to route to."""
    geo = with_tests(payloads.where(F.col("api").startswith("geo_")))
    # The set per hour holds at most the handful of endpoint names.
    hourly = geo.groupBy(instant_utc_hour(F.col("checked_at")).alias("hour")).agg(
        F.array_sort(F.collect_set(F.when(F.col("country_ok"), F.col("api")))).alias("available")
    )
    return hourly.withColumn("choice", F.coalesce(F.get(F.col("available"), 0), F.lit("none")))


def quote_ready_daily(payloads: DataFrame) -> DataFrame:
    """Per UTC day: quote checks, ready answers and the first ready time."""
    q = with_tests(payloads.where(F.col("api") == QUOTE_API))
    return q.groupBy(instant_utc_date(F.col("checked_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if("finance_ok").alias("n_ready"),
        F.min(F.when(F.col("finance_ok"), F.col("checked_at"))).alias("first_ready_at"),
    )


def outages(payloads: DataFrame) -> DataFrame:
    """Every run of failing checks per endpoint, with its first check and the recovery."""
    return failed_runs(api_ok(payloads))


def failed_runs(checks: DataFrame) -> DataFrame:
    """The outages in ``checks``, which have ``api``, ``checked_at``, ``payload_id`` and ``ok``.

    A failing check belongs to the outage after the passes counted before it.  Passes
    are counted per day first, so no window holds more than a day of one endpoint.
    """
    day = instant_utc_date(F.col("checked_at"))
    checks = checks.select("api", day.alias("day"), "checked_at", "payload_id", F.col("ok").cast("long").alias("passed"))
    days = checks.groupBy(F.col("api").alias("on_api"), F.col("day").alias("on_day")).agg(F.sum("passed").alias("passes"))
    earlier = Window.partitionBy("on_api").orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("on_api", "on_day", F.coalesce(F.sum("passes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("api", "day").orderBy("checked_at", "payload_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = checks.withColumn("today", F.sum("passed").over(within)).join(
        days, (F.col("api") == F.col("on_api")) & (F.col("day") == F.col("on_day"))
    )
    # A pass ends the outage, if any, that follows the pass before it.
    outage = (F.col("before") + F.col("today") - F.col("passed")).alias("outage")
    failed = F.col("passed") == 0
    return (
        counted.groupBy("api", outage)
        .agg(
            F.min(F.when(failed, F.struct("checked_at", "payload_id"))).alias("first"),
            F.max(F.when(~failed, F.col("checked_at"))).alias("ended_at"),
            F.count_if(failed).alias("n_failed"),
        )
        .where(F.col("n_failed") > 0)
        .select("api", F.col("first.payload_id").alias("first_payload_id"), F.col("first.checked_at").alias("started_at"), "ended_at", "n_failed")
    )


def json_shapes(payloads: DataFrame) -> DataFrame:
    """Count of raw bodies per endpoint and shape."""
    p = J.with_parsed(payloads, "body", "__json")
    return p.groupBy("api", J.json_shape(F.col("body"), F.col("__json")).alias("shape")).agg(F.count(F.lit(1)).alias("n"))


def health_counts(payloads: DataFrame) -> DataFrame:
    """Checks and useful answers per endpoint and UTC hour."""
    return (
        api_ok(payloads)
        .groupBy("api", instant_utc_hour(F.col("checked_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_checks"), F.count_if("ok").alias("n_ok"))
    )


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, "api_payloads")


def run_country_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation checks whose body names a non-empty country, with that country."""
    return country_ok_rows(_payloads(spark, folder))


def run_finance_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Quote health checks whose finance.result is an explicit JSON null (the ready signal)."""
    return finance_ok_rows(_payloads(spark, folder))


def run_geo_choice_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, the geolocation endpoints that answered usefully and the one to route to."""
    return geo_choice_hourly(_payloads(spark, folder))


def run_quote_ready_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how often the quote endpoint was ready and when it first was."""
    return quote_ready_daily(_payloads(spark, folder))


def run_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of each endpoint: when it began, when the endpoint recovered, how many checks failed."""
    return outages(_payloads(spark, folder))


def run_json_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Health-check bodies per endpoint by shape: missing, empty, unparsable, object or other JSON."""
    return json_shapes(_payloads(spark, folder))
