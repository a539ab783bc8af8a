"""Streaming jobs over extracts that arrive as files.

Every sink write is keyed by the micro-batch id or replaces a whole result,
so when a batch is replayed after a failure the sink ends up the same: with
the checkpointed offsets and state this gives exactly-once results.  No
query uses a watermark, so no row is ever dropped as late; aggregation state
is bounded by the number of groups (days, endpoint-hours).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.operators.joins import DEFAULT_HOT_ROWS
from lakeferry.operators.merge import latest_per_key
from lakeferry.plans.api_health import health_counts
from lakeferry.plans.contracts import AS_OF, daily_totals, enrich_contracts
from lakeferry.plans.prices import BAR_COLUMNS, flatten_docs, typed_docs
from lakeferry.session import run_dir
from lakeferry.sinks.files import write_parquet, write_partitioned
from lakeferry.sources.files import read_if_present, read_parquet, read_source_table


def read_table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they arrive.

    The table is ``<folder>/<name>.parquet``, one file or a folder of part files.
    With ``pattern`` it is the files of that name pattern right in ``folder``.
    """
    if pattern is None:
        schema = read_source_table(spark, folder, name).schema
        # Streams take a single file only where the path is a pattern; the braces make it one.
        path = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    else:
        schema, path = spark.read.parquet(f"{folder}/{pattern}").schema, folder
    reader = spark.readStream.schema(schema)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter) -> None:
    """Start a query, let it take all rows there are now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- enrichment


def write_enriched_batch(batch: DataFrame, batch_id: int, customers: DataFrame, sink: str, as_of: dt.datetime = AS_OF, hot_rows: int | None = DEFAULT_HOT_ROWS) -> None:
    """Enrich one micro-batch and write it as ``<sink>/batch_id=<id>``.

    Rewriting the same batch id replaces that partition only, so a batch
    replayed after a failure leaves the sink as one clean run would.
    """
    out = enrich_contracts(batch, customers, as_of, hot_rows=hot_rows).withColumn("batch_id", F.lit(batch_id))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)


def stream_enrich(contracts: DataFrame, customers: DataFrame, sink: str, checkpoint: str, as_of: dt.datetime = AS_OF, hot_rows: int | None = DEFAULT_HOT_ROWS) -> None:
    """Enrich each micro-batch of contracts against the customers table.

    Each batch is joined as a static DataFrame, so the skew-safe join applies.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The hot-key count and the join both read the micro-batch.
        batch.persist()
        try:
            write_enriched_batch(batch, batch_id, customers, sink, as_of, hot_rows)
        finally:
            batch.unpersist()

    run_to_end(contracts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_enriched_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The enriched rows in the sink, without the micro-batch partition column."""
    return spark.read.parquet(sink).drop("batch_id")


# ---------------------------------------------------------------- running aggregates


def stream_complete(aggregated: DataFrame, target: str, checkpoint: str) -> None:
    """Keep ``target`` equal to the full current result of a streaming aggregation.

    The state holds one row per group; each batch rewrites the (small)
    result table, which makes replays harmless.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, target)

    run_to_end(aggregated.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def stream_daily_totals(contracts: DataFrame, target: str, checkpoint: str) -> None:
    """Running contract totals per local creation day."""
    stream_complete(daily_totals(contracts), target, checkpoint)


def stream_api_health(payloads: DataFrame, target: str, checkpoint: str) -> None:
    """Running check and success counts per endpoint and UTC hour."""
    stream_complete(health_counts(payloads), target, checkpoint)


# ---------------------------------------------------------------- price history


HISTORY_BUCKETS = 64
HISTORY_COLUMNS = ["symbol", *BAR_COLUMNS, "response_id", "requested_at"]


def merge_history(spark: SparkSession, responses: DataFrame, table: str, staging: str, batch_id: int, buckets: int = HISTORY_BUCKETS) -> None:
    """Merge the bars of ``responses`` into ``table``: per symbol and timestamp the newest response wins.

    The table is Parquet partitioned by a hash bucket of the symbol, and each bar
    keeps when it was requested, so batches may come in any order.  Only buckets with
    new bars are rewritten.  Their new contents are staged first; a marker says which
    batch a finished copy belongs to.  If the run stops while buckets are swapped, the
    replayed batch finds its copy and only repeats the swap, so no bar is lost.
    """
    slot = f"{staging}/{batch_id % 2}"  # the copy of the batch before stays until this one is through
    marker = read_if_present(spark, f"{slot}_batch")
    if marker is None or marker.first().batch_id != batch_id:
        docs = typed_docs(responses, ["response_id", "requested_at"])
        bars = flatten_docs(docs, ["response_id", "requested_at", "symbol"], first_block_only=True).where(F.col("timestamp").isNotNull())
        new = bars.select(*HISTORY_COLUMNS, F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int").alias("bucket"))
        old = read_if_present(spark, table)
        if old is not None:
            touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most ``buckets``
            new = new.unionByName(old.where(F.col("bucket").isin(touched)).select(*HISTORY_COLUMNS, "bucket"))
        write_parquet(latest_per_key(new, ["bucket", "symbol", "timestamp"], [F.col("requested_at"), F.col("response_id")]), slot)
        write_parquet(spark.createDataFrame([(batch_id,)], "batch_id long"), f"{slot}_batch")
    write_partitioned(read_parquet(spark, slot), table, ["bucket"])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The keyed price history, one row per (symbol, timestamp)."""
    return read_parquet(spark, table).select("symbol", *BAR_COLUMNS, "response_id")


def stream_price_history(spark: SparkSession, responses: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the merged price history from a stream of raw chart responses, without streaming state."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_history(spark, batch, table, f"{checkpoint}_merge_staging", batch_id)

    run_to_end(responses.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------- runners


def run_stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts read as a stream, enriched and appended to a restartable sink."""
    work = run_dir(spark, "stream_enrich")
    contracts = read_table_stream(spark, folder, "contracts")
    stream_enrich(contracts, read_source_table(spark, folder, "customers"), f"{work}/sink", f"{work}/checkpoint")
    return read_enriched_sink(spark, f"{work}/sink")


def run_stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running contract totals per local day over contracts read as a stream."""
    work = run_dir(spark, "stream_daily_totals")
    stream_daily_totals(read_table_stream(spark, folder, "contracts"), f"{work}/totals", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/totals")


def run_stream_api_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly check and success counts per endpoint over health checks read as a stream."""
    work = run_dir(spark, "stream_api_health")
    stream_api_health(read_table_stream(spark, folder, "api_payloads"), f"{work}/health", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/health")


def run_stream_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The merged price history maintained from chart responses read as a stream."""
    work = run_dir(spark, "stream_prices")
    stream_price_history(spark, read_table_stream(spark, folder, "chart_responses"), f"{work}/history", f"{work}/checkpoint")
    return read_history(spark, f"{work}/history")
