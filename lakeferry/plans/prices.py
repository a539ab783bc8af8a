"""The prices flow: daily one-year chart responses to a price table.

A raw response body holds ``{"chart": {"result": [doc], ...}}``.  Its
*document* is the first element of ``chart.result`` when the body is JSON and
that element is an object.  A document carries ``meta.symbol``, a
``timestamp`` array of epoch seconds and ``indicators.quote``, a list of
blocks of parallel arrays ``close, high, low, open, volume``.  Flattening
zips each block with the timestamps into one row per position, padding the
shorter arrays with nulls.

Because the same symbol is fetched on many days, histories overlap; the
merged history keeps, per (symbol, timestamp), the bar of the newest fetch.
Its size per symbol is bounded by the number of trading days, which is what
makes per-symbol windows safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions import json as J
from lakeferry.functions.calendar import LOCAL_TZ, epoch_to_date, format_date, month_start
from lakeferry.operators.merge import latest_per_key
from lakeferry.session import run_dir
from lakeferry.sinks.files import land_json_by_key, write_parquet
from lakeferry.sources.files import read_csv, read_parquet, read_source_table

# The parallel arrays of a quote block and the type of their elements.
PRICE_FIELDS = {"close": "double", "high": "double", "low": "double", "open": "double", "volume": "bigint"}
BAR_COLUMNS = ["timestamp", "close", "high", "low", "open", "volume", "date"]
BAR_SCHEMA = "response_id bigint, symbol string, timestamp bigint, close double, high double, low double, open double, volume bigint, date string"
PRICE_TABLE_SCHEMA = "timestamp bigint, close double, high double, low double, open double, volume bigint, date string, symbol string"


# ---------------------------------------------------------------- documents


def with_docs(responses: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``__json`` (the parsed body) and ``__doc`` (the chart document or null).

    ``partitions`` spreads the bodies over that many tasks before they are parsed,
    which pays off for a table stored as fewer files than there are cores.
    """
    spread = responses.repartition(partitions) if partitions else responses
    return J.with_parsed(spread, "body", "__json").withColumn("__doc", J.chart_doc(F.col("__json")))


def only_docs(responses: DataFrame) -> DataFrame:
    """The responses that have a document, with ``__doc``.

    A filter on the document would be moved below the parsing and parse every body
    a second time; exploding a list of one document or none is not.
    """
    found = F.filter(F.array("__doc"), lambda d: d.isNotNull())
    return with_docs(responses).select(*responses.columns, F.explode(found).alias("__doc"))


def doc_symbol(doc: Column) -> Column:
    """``meta.symbol`` when it is a JSON string."""
    return J.string_value(doc, "$.meta.symbol")


def doc_text(body: Column, doc: Column) -> Column:
    """The document as JSON text, as written in the body (number forms kept).

    The VARIANT value decides whether there is a document; the text itself
    is copied out of the body, since re-serialising a VARIANT normalises
    numbers such as ``15.0`` to ``15``.
    """
    return F.when(doc.isNotNull(), F.coalesce(F.get_json_object(body, "$.chart.result[0]"), F.to_json(doc)))


def typed_doc(doc: Column) -> Column:
    """The document in the declared chart shape; values of another type become null.

    Only JSON numbers are numbers: texts such as ``"1.5"`` and booleans are not.
    """
    quotes = F.transform(
        F.try_variant_get(doc, "$.indicators.quote", "array<variant>"),
        lambda q: F.struct(*[J.number_array(q, f"$.{name}", kind).alias(name) for name, kind in PRICE_FIELDS.items()]),
    )
    meta = F.struct(J.string_value(doc, "$.meta.symbol").alias("symbol"))
    return F.struct(
        F.when(J.is_object(J.field(doc, "$.meta")), meta).alias("meta"),
        J.number_array(doc, "$.timestamp", "bigint").alias("timestamp"),
        F.when(J.is_object(J.field(doc, "$.indicators")), F.struct(quotes.alias("quote"))).alias("indicators"),
    )


def unwrap(responses: DataFrame) -> DataFrame:
    """``(response_id, symbol, doc)`` per response: the document as JSON text, or nulls."""
    d = with_docs(responses)
    return d.select("response_id", doc_symbol(F.col("__doc")).alias("symbol"), doc_text(F.col("body"), F.col("__doc")).alias("doc"))


def meta_fields(responses: DataFrame) -> DataFrame:
    """The document's ``meta`` fields as flat columns, per response with a document."""
    d = only_docs(responses)
    doc = F.col("__doc")

    def text(key: str) -> Column:
        return J.string_value(doc, f"$.meta.{key}")

    return d.select(
        "response_id",
        text("symbol").alias("symbol"),
        text("currency").alias("currency"),
        text("exchangeName").alias("exchange_name"),
        text("instrumentType").alias("instrument_type"),
        J.number_value(doc, "$.meta.regularMarketPrice").alias("regular_market_price"),
        text("dataGranularity").alias("data_granularity"),
        text("range").alias("range_label"),
    )


def normalized_symbol(c: Column) -> Column:
    """A requested symbol compared without case or surrounding white space."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome``: no_body, not_json, no_result or doc."""
    outcome = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("__json").isNull(), F.lit("not_json"))
        .when(F.col("__doc").isNull(), F.lit("no_result"))
        .otherwise(F.lit("doc"))
    )
    return with_docs(responses).withColumn("outcome", outcome)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Count of fetch outcomes per requested symbol."""
    return with_outcome(responses).groupBy(normalized_symbol(F.col("symbol")).alias("symbol"), "outcome").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- flattening


def _blocks(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per quote block: ``keep`` columns, ``block`` position, ``timestamp`` and ``q``."""
    return docs.select(*keep, "timestamp", F.posexplode(F.col("indicators.quote")).alias("block", "q"))


def _block_rows(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """Zip a block's arrays with the timestamps; any missing array yields no rows."""
    arrays = [F.col("timestamp")] + [F.col("q").getField(f) for f in PRICE_FIELDS]
    complete = F.greatest(*[a.isNull() for a in arrays]) == F.lit(False)
    zipped = F.arrays_zip(*[a.alias(n) for a, n in zip(arrays, ["timestamp", *PRICE_FIELDS])])
    rows = blocks.where(complete).select(*keep, "block", F.inline(zipped))
    return rows.withColumn("date", format_date(epoch_to_date(F.col("timestamp"))))


def flatten_docs(docs: DataFrame, keep: list[str], first_block_only: bool = False) -> DataFrame:
    """Bars of typed documents (columns ``timestamp`` and ``indicators``).

    One row per block and position, in block order; ``keep`` columns are
    carried along and ``date`` is the UTC day as ``dd-MM-yyyy``.
    """
    blocks = _blocks(docs, keep)
    if first_block_only:
        blocks = blocks.where(F.col("block") == 0)
    return _block_rows(blocks, keep)


def typed_docs(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Responses with a document, as ``keep`` columns, ``symbol``, ``timestamp`` and ``indicators``."""
    d = only_docs(responses)
    d = d.select(*keep, doc_symbol(F.col("__doc")).alias("symbol"), typed_doc(F.col("__doc")).alias("__t"))
    return d.select(*keep, "symbol", F.col("__t.timestamp").alias("timestamp"), F.col("__t.indicators").alias("indicators"))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Every response's bars: ``response_id, symbol`` and the bar columns."""
    docs = typed_docs(responses, ["response_id"])
    return flatten_docs(docs, ["response_id", "symbol"]).select("response_id", "symbol", *BAR_COLUMNS)


def block_lengths(responses: DataFrame) -> DataFrame:
    """Array lengths of every quote block, and the rows the block flattens to."""
    docs = typed_docs(responses, ["response_id"])
    blocks = _blocks(docs, ["response_id"])

    def n(c: Column) -> Column:
        return F.when(c.isNotNull(), F.size(c))

    arrays = [F.col("timestamp")] + [F.col("q").getField(f) for f in PRICE_FIELDS]
    complete = F.greatest(*[a.isNull() for a in arrays]) == F.lit(False)
    return blocks.select(
        "response_id",
        F.col("block").cast("int").alias("block"),
        n(F.col("timestamp")).alias("n_timestamp"),
        *[n(F.col("q").getField(f)).alias(f"n_{f}") for f in PRICE_FIELDS],
        F.when(complete, F.greatest(*[F.size(a) for a in arrays])).otherwise(F.lit(0)).alias("n_rows"),
    )


def merged_history(responses: DataFrame) -> DataFrame:
    """One bar per (symbol, timestamp) from the newest response (requested_at, then response_id).

    Only the first quote block of each document counts.  The winner is
    picked by a partial aggregate, so repeated responses and hot symbols
    reduce on the map side.
    """
    docs = typed_docs(responses, ["response_id", "requested_at"])
    bars = flatten_docs(docs, ["response_id", "requested_at", "symbol"], first_block_only=True).where(F.col("timestamp").isNotNull())
    best = latest_per_key(
        bars.select("symbol", "timestamp", "requested_at", "response_id", *BAR_COLUMNS[1:]),
        ["symbol", "timestamp"],
        [F.col("requested_at"), F.col("response_id")],
    )
    return best.select("symbol", *BAR_COLUMNS, "response_id")


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("timestamp")


def daily_returns(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Close-to-close return per symbol, against the previous bar's close; ``keep`` names more columns to keep."""
    prev = F.lag("close").over(_by_symbol())
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return history.select("symbol", "timestamp", "close", *keep, prev.alias("prev_close")).withColumn("daily_return", ret)


def moving_average(history: DataFrame, bars: int = 20) -> DataFrame:
    """Trailing mean of the close over ``bars`` bars; null until a full window exists."""
    w = _by_symbol().rowsBetween(-(bars - 1), 0)
    n_rows = F.row_number().over(_by_symbol())
    n_close = F.count("close").over(w)
    mean = F.avg("close").over(w)
    return history.select(
        "symbol",
        "timestamp",
        F.when((n_rows >= bars) & (n_close > 0), mean).alias("ma20"),
        n_close.cast("int").alias("n_in_window"),
    )


def symbol_range(history: DataFrame) -> DataFrame:
    """Span, extremes and latest close of each symbol's history."""
    return history.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.max(F.struct("timestamp", "close")).getField("close").alias("last_close"),
    )


def monthly_ohlc(history: DataFrame) -> DataFrame:
    """Monthly open, high, low, close and volume per symbol (UTC months)."""
    first_open = F.min(F.when(F.col("open").isNotNull(), F.struct("timestamp", "open"))).getField("open")
    last_close = F.max(F.when(F.col("close").isNotNull(), F.struct("timestamp", "close"))).getField("close")
    return history.groupBy("symbol", month_start(epoch_to_date(F.col("timestamp"))).alias("month")).agg(
        first_open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close.alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def volume_median(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median daily volume per symbol, with the exact count of volumes."""
    return (
        history.where(F.col("volume").isNotNull())
        .groupBy("symbol")
        .agg(F.percentile_approx("volume", 0.5, accuracy).alias("median_volume"), F.count(F.lit(1)).alias("n_volumes"))
    )


def bar_date_labels(responses: DataFrame) -> DataFrame:
    """Each distinct bar timestamp with its date in UTC and in local time."""
    docs = only_docs(responses)
    stamps = J.number_array(F.col("__doc"), "$.timestamp", "bigint")
    ts = docs.select(F.explode(stamps).alias("timestamp")).where(F.col("timestamp").isNotNull()).distinct()
    return ts.select(
        "timestamp",
        format_date(epoch_to_date(F.col("timestamp"))).alias("date_utc"),
        format_date(epoch_to_date(F.col("timestamp"), LOCAL_TZ)).alias("date_local"),
    )


def latest_docs(responses: DataFrame) -> DataFrame:
    """Per document symbol (as written), the newest response's document as JSON text."""
    d = only_docs(responses)
    d = d.select(doc_symbol(F.col("__doc")).alias("symbol"), "response_id", "requested_at", doc_text(F.col("body"), F.col("__doc")).alias("doc"))
    d = d.where(F.col("symbol").isNotNull())
    return latest_per_key(d, ["symbol"], [F.col("requested_at"), F.col("response_id")])


def watchlist_coverage(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests and usable documents per active watchlist symbol.

    Each response is read once and yields two observations: a request under
    its normalised requested symbol, and (with a document) a document under
    the document's own symbol; one aggregation counts both.  The watchlist
    side is small and fixed in size.
    """
    d = with_docs(responses)
    seen = d.select(
        F.inline(
            F.array(
                F.struct(normalized_symbol(F.col("symbol")).alias("symbol"), F.lit(True).alias("request"), F.lit(None).cast("timestamp").alias("doc_at")),
                F.struct(
                    doc_symbol(F.col("__doc")).alias("symbol"),
                    F.lit(False).alias("request"),
                    F.when(F.col("__doc").isNotNull(), F.col("requested_at")).alias("doc_at"),
                ),
            )
        )
    )
    # Drop the document observation of responses without a usable document.
    seen = seen.where(F.col("request") | (F.col("doc_at").isNotNull() & F.col("symbol").isNotNull()))
    per_symbol = seen.groupBy("symbol").agg(
        F.count_if("request").alias("n_requests"),
        F.count_if(~F.col("request")).alias("n_docs"),
        F.max("doc_at").alias("last_doc_at"),
    )
    active = watchlist.where(F.col("active")).select("symbol")
    out = active.join(per_symbol, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
        F.coalesce(F.col("n_docs"), F.lit(0)).alias("n_docs"),
        "last_doc_at",
    )


# ------------------------------------------------------------------- runners


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, "chart_responses")


def run_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """The first chart document of every response with its symbol; bad bodies give nulls."""
    return unwrap(_responses(spark, folder))


def run_meta_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The chart documents' meta fields as flat columns."""
    return meta_fields(_responses(spark, folder))


def run_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes per requested symbol: no body, not JSON, no result or a document."""
    return response_outcomes(_responses(spark, folder))


def run_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every response's price arrays as one row per trading day and quote block."""
    return flatten_responses(_responses(spark, folder))


def run_block_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Array lengths of every quote block, to find ragged or incomplete documents."""
    return block_lengths(_responses(spark, folder))


def run_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One price bar per symbol and day from the newest fetch."""
    return merged_history(_responses(spark, folder))


def run_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close return per symbol over the merged history."""
    return daily_returns(merged_history(_responses(spark, folder)))


def run_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bar trailing mean of the close per symbol over the merged history."""
    return moving_average(merged_history(_responses(spark, folder)))


def run_symbol_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: span, extremes and latest close of the merged history."""
    return symbol_range(merged_history(_responses(spark, folder)))


def run_monthly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open, high, low, close and volume per symbol from the merged history."""
    return monthly_ohlc(merged_history(_responses(spark, folder)))


def run_volume_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median daily volume per symbol over the merged history."""
    return volume_median(merged_history(_responses(spark, folder)))


def run_bar_date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar timestamp with its date in UTC and in local time."""
    return bar_date_labels(_responses(spark, folder))


def run_watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and usable documents per active watchlist symbol."""
    return watchlist_coverage(read_source_table(spark, folder, "watchlist"), _responses(spark, folder))


def land_latest(spark: SparkSession, responses: DataFrame, landing: str) -> DataFrame:
    """Land the newest document of each symbol under ``<landing>/symbol=<symbol>/``.

    Returns the landed index ``(symbol, response_id, requested_at, doc)``,
    itself staged next to the documents so the landing runs once.
    """
    index_path = f"{landing}_index"
    write_parquet(latest_docs(responses), index_path)
    index = read_parquet(spark, index_path)
    land_json_by_key(index, landing, "symbol")
    return index


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Landed documents in the declared chart shape, plus the ``symbol`` key of their folder.

    They are read as text and typed like documents taken from responses, so a value
    of the wrong type costs that value and never the whole field.
    """
    lines = spark.read.schema("value string, symbol string").text(landing)
    docs = J.with_parsed(lines, "value", "__json").select("symbol", typed_doc(F.col("__json")).alias("doc"))
    return docs.select("doc.*", "symbol")


def run_land_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Land the newest document per symbol; return what was landed."""
    return land_latest(spark, _responses(spark, folder), f"{run_dir(spark, 'market-data')}/prices")


def run_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed documents back with the declared nested schema."""
    landing = f"{run_dir(spark, 'market-data')}/prices"
    land_latest(spark, _responses(spark, folder), landing)
    return read_landed(spark, landing).select("meta", "timestamp", "indicators")


def full_load(spark: SparkSession, responses: DataFrame, lake: str, warehouse) -> DataFrame:
    """Land, flatten the landed documents, export CSV per symbol, replace the prices table."""
    landing = f"{lake}/prices"
    land_latest(spark, responses, landing)
    docs = read_landed(spark, landing)
    bars = flatten_docs(docs, ["symbol"]).select(*BAR_COLUMNS, "symbol")
    export = f"{lake}/formatted_prices"
    # Each landed document is one file, read by one task, so a symbol's bars
    # already sit in one task and its folder gets one file without a shuffle.
    bars.write.mode("overwrite").option("header", True).partitionBy("symbol").csv(export)
    loaded = read_csv(spark, export, PRICE_TABLE_SCHEMA)
    warehouse.replace("prices", loaded, typed=False)
    return warehouse.read("prices").select("symbol", *BAR_COLUMNS)


def fetched_as_responses(fetched: DataFrame) -> DataFrame:
    """Fetch results in the shape of stored chart responses.

    The response id is a hash of symbol and fetch time, so a stored fetch
    keeps its id; failed fetches keep a null body.
    """
    return fetched.select(
        F.xxhash64("symbol", "fetched_at").alias("response_id"),
        "symbol",
        F.col("fetched_at").alias("requested_at"),
        "http_status",
        "body",
    )


def run_prices(spark: SparkSession, symbols: DataFrame, url_template: str, lake: str, warehouse, headers: dict[str, str] | None = None) -> DataFrame:
    """Fetch every symbol's chart, store the responses once, then run the full load."""
    from lakeferry.sources.http import fetch_charts

    raw = f"{lake}/chart_responses"
    write_parquet(fetched_as_responses(fetch_charts(symbols, url_template, headers)), raw)
    return full_load(spark, read_parquet(spark, raw), lake, warehouse)


def run_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole prices flow into a new lake folder and warehouse."""
    from lakeferry.sinks.warehouse import LakeWarehouse

    warehouse = LakeWarehouse(spark, run_dir(spark, "warehouse"))
    return full_load(spark, _responses(spark, folder), run_dir(spark, "market-data"), warehouse)
