"""Health checks and price requests followed as they arrive: alerts on outages, requests sent without a ready signal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.plans.api_health import QUOTE_API, api_ok, failed_runs
from lakeferry.session import run_dir
from lakeferry.sinks.files import write_parquet
from lakeferry.sources.files import read_parquet
from lakeferry.streaming.jobs import read_table_stream, run_to_end

# How long the price flow waits for its endpoint.
PATIENCE = dt.timedelta(seconds=300)
NO_OUTAGES = "api string, first_payload_id long, started_at timestamp, alerted boolean"


def alert_batch(batch: DataFrame, batch_id: int, sink: str, state: str, patience: dt.timedelta = PATIENCE) -> None:
    """Write the alerts that ``batch`` makes due to ``<sink>/batch_id=<id>``.

    The outages still open, at most one per endpoint, pass from batch to batch in two
    places taking turns.  So a batch repeated after a failure finds what it found before.
    """
    spark = batch.sparkSession
    open_before = read_parquet(spark, f"{state}/{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], NO_OUTAGES)
    checks = api_ok(batch).select("api", "checked_at", "payload_id", "ok")
    # An open outage goes on from its first failing check.
    first = open_before.select("api", F.col("started_at").alias("checked_at"), F.col("first_payload_id").alias("payload_id"), F.lit(False).alias("ok"))
    known = open_before.select("first_payload_id", "alerted")
    due = F.col("started_at") + F.lit(patience)
    now = batch.agg(F.max("checked_at")).first()[0]
    outages = failed_runs(checks.union(first)).join(known, "first_payload_id", "left").withColumn("alerted_at", due)
    outages = outages.withColumn("overdue", (F.lit(now) > due) & (F.col("ended_at").isNull() | (F.col("ended_at") > due)))
    new = F.col("overdue") & ~F.coalesce("alerted", F.lit(False))
    write_parquet(outages.where(new).select("api", "first_payload_id", "started_at", "alerted_at"), f"{sink}/batch_id={batch_id}")
    still_open = outages.where("ended_at is null").select("api", "first_payload_id", "started_at", F.coalesce("overdue", "alerted").alias("alerted"))
    write_parquet(still_open, f"{state}/{batch_id % 2}")


def stream_alerts(payloads: DataFrame, sink: str, checkpoint: str, patience: dt.timedelta = PATIENCE) -> None:
    """Alert once per outage in which an endpoint passes no check for ``patience`` after the first failure.

    ``payloads`` come in order of ``checked_at``.  An alert goes out with the first batch
    that holds a later check of any endpoint, whether or not the outage is over.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alert_batch(batch, batch_id, sink, f"{checkpoint}_outages", patience)

    run_to_end(payloads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def ready_before(responses: DataFrame, payloads: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Each price request with every ready signal of the quote endpoint in the ``patience`` before it, or with nulls.

    Both sides are streams in order of their times.  A row is kept until both have moved
    on so far that nothing can match it any more.  The millisecond of delay keeps rows
    whose time equals the last one seen.

    Time is cut into slots as long as the patience, and signals also count in the slot
    after theirs.  So the slot is a key to join on, spread over many tasks.
    """

    def slot(time: str):
        return F.floor(F.unix_micros(time) / (patience / dt.timedelta(microseconds=1)))

    requests = responses.select("response_id", "requested_at").withWatermark("requested_at", "1 millisecond")
    requests = requests.dropDuplicates(["response_id", "requested_at"]).withColumn("slot", slot("requested_at"))
    checks = api_ok(payloads.withWatermark("checked_at", "1 millisecond"))
    # Not a filter: Spark would move that before the watermark, which then stood still while no signal comes.
    slots = F.when((F.col("api") == QUOTE_API) & F.col("ok"), F.array(slot("checked_at"), slot("checked_at") + 1))
    signals = checks.select("payload_id", "checked_at", F.explode(slots).alias("of_slot"))
    in_time = (F.col("checked_at") <= F.col("requested_at")) & (F.col("checked_at") >= F.col("requested_at") - F.lit(patience))
    return requests.join(signals, (F.col("slot") == F.col("of_slot")) & in_time, "left").select("response_id", "requested_at", "payload_id", "checked_at")


def with_end(stream: DataFrame, folder: str) -> DataFrame:
    """``stream`` and the rows written to ``folder``, which tell it that nothing more will come."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("append").parquet(folder)
    return stream.unionByName(spark.readStream.schema(stream.schema).parquet(folder))


def write_end(spark: SparkSession, schema, folder: str, time: str, at: dt.datetime) -> None:
    """Add a row to ``folder`` that has only a time, later than any real one."""
    row = {time: at}
    spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).write.mode("append").parquet(folder)


def stream_ready(responses: DataFrame, payloads: DataFrame, sink: str, checkpoint: str, ended: bool = True) -> None:
    """Write the matches of ``ready_before`` to ``sink`` as both streams arrive.

    With ``ended`` both streams are closed once all their rows are in, so the last requests
    without a signal are written, too.  After that nothing more may be added to them.
    """
    spark = responses.sparkSession
    folders = f"{checkpoint}_end/requests", f"{checkpoint}_end/checks"
    matches = ready_before(with_end(responses, folders[0]), with_end(payloads, folders[1]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{sink}/batch_id={batch_id}")

    writer = matches.writeStream.foreachBatch(write_batch).outputMode("append").option("checkpointLocation", checkpoint)
    run_to_end(writer)
    if ended:
        write_end(spark, responses.schema, folders[0], "requested_at", dt.datetime(9000, 1, 1))
        write_end(spark, payloads.schema, folders[1], "checked_at", dt.datetime(9000, 1, 2))
        run_to_end(writer)


def run_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on endpoints that failed for five minutes, from health checks read as a stream."""
    work = run_dir(spark, "stream_alerts")
    stream_alerts(read_table_stream(spark, folder, "api_payloads"), f"{work}/alerts", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/alerts").drop("batch_id")


def run_stream_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests and the ready signals shortly before them, both read as streams."""
    work = run_dir(spark, "stream_ready")
    responses, payloads = (read_table_stream(spark, folder, name) for name in ("chart_responses", "api_payloads"))
    stream_ready(responses, payloads, f"{work}/matches", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/matches").drop("batch_id")
