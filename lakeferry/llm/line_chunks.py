"""Remove passages of several lines that other documents hold as well.

A hash rolls over the hashes of a text's lines, and where some of its bits are zero a
chunk of lines ends.  Added lines move only the cuts next to them, so long passages fall
into equal chunks wherever they stand.  A chunk of two or more lines goes if its bytes
equal those of a chunk that stood earlier in the corpus.

The ends of a passage, and passages of a few lines, share their chunks with the text
around them.  So in what is left every two neighbouring lines are looked up as well: both
go if they stood together earlier.  That extends a passage line by line to its edges.
Its first occurrence stays, and so does a single line, which may repeat by chance.

Everything here is built-in column functions, so Spark runs it inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table

# A line feed before a line that is not blank.
NEXT_LINE = r"\n(?=[^\S\n]*\S)"
BLANKS = " \t\r\n\f\x0b"
# One place in this many is a cut.
MEAN_LINES = 4


def with_lines(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``lines``: each text's lines, with the blank lines that follow them.

    Joined by line feeds the lines are the text again; a null text has null lines.
    """
    return docs.select(*keep, F.split("text", NEXT_LINE).alias("lines"))


def line_chunks(lined: DataFrame) -> DataFrame:
    """``(doc_id, begin, chunk, following)``: chunks with the place of their first line, from 1, and the line after them.

    White space at the end of a line, and blank lines after it, are left out.
    """
    bare = F.transform("lines", lambda line: F.rtrim(line, F.lit(BLANKS)))
    rows = lined.where(F.col("doc_id").isNotNull() & (F.size("lines") > 1)).select("doc_id", bare.alias("bare"))
    rows = rows.select("*", F.transform("bare", lambda line: F.xxhash64(line)).alias("hashes"))

    def begins(_, i):
        rolled = F.xxhash64(F.get("hashes", i - 2), F.get("hashes", i - 1))
        # Only a text's first line can be blank; it is a chunk of its own.
        return (i == 0) | (F.pmod(rolled, F.lit(MEAN_LINES)) == 0) | (F.get("bare", i - 1) == "")

    rows = rows.select("doc_id", "bare", F.transform("hashes", begins).alias("begins"))
    # Bare lines hold no line feed, so an empty line can stand for a cut.
    marked = F.transform("bare", lambda line, i: F.when(F.get("begins", i) & (i > 0), F.concat(F.lit("\n"), line)).otherwise(line))
    places = F.filter(F.transform("begins", lambda cut, i: F.when(cut, i + 1)), lambda place: place.isNotNull())
    rows = rows.select("doc_id", "bare", places.alias("begin"), F.split(F.array_join(marked, "\n"), "\n\n").alias("chunk"))
    following = F.transform("begin", lambda _, k: F.get("bare", F.get("begin", k + 1) - 1)).alias("following")
    rows = rows.select("doc_id", "begin", "chunk", following)
    return rows.select("doc_id", F.explode(F.arrays_zip("begin", "chunk", "following")).alias("part")).select("doc_id", "part.*")


def repeated_lines(lined: DataFrame) -> DataFrame:
    """``(doc_id, place)`` of every line in a passage of two or more that stood earlier in the corpus.

    Earlier means a smaller ``doc_id``, then a smaller place (from 1) in the text.
    A line may come more than once.
    """
    chunks = staged(line_chunks(lined).withColumn("digest", F.xxhash64("chunk")), "line-chunks")
    first = chunks.where(F.instr("chunk", "\n") > 0).groupBy(F.col("digest").alias("first_digest"))
    first = first.agg(F.min(F.struct("doc_id", "begin", "chunk")).alias("first"), F.count("*").alias("times"))
    # Read from files, both sides are shuffled for the join, so Spark can split a very common chunk.
    first = staged(first.where(F.col("times") > 1), "first-chunks")
    same = (F.col("digest") == F.col("first_digest")) & (F.col("chunk") == F.col("first.chunk"))
    earlier = F.struct("first.doc_id", "first.begin") < F.struct("doc_id", "begin")
    lines = F.split("chunk", "\n")
    judged = chunks.join(first, same & earlier, "left").select(
        "doc_id", "begin", "following", lines.alias("lines"), F.when(F.col("first").isNotNull(), F.size(lines)).otherwise(0).alias("n_gone")
    )
    # Of a chunk that goes, only the last line is looked up again, with the line after it.
    skipped = F.greatest(F.col("n_gone") - 1, F.lit(0))
    edge = F.concat(F.slice("lines", skipped + 1, F.size("lines")), F.array("following"))
    judged = judged.select("doc_id", "begin", "n_gone", (F.col("begin") + skipped).alias("place"), edge.alias("lines"))
    both = F.zip_with(
        "lines",
        F.slice("lines", 2, F.size("lines")),
        lambda a, b: F.when((a != "") & (b != ""), F.unhex(F.sha2(F.concat(a, F.lit("\n"), b), 256))),
    )
    judged = staged(judged.select("doc_id", "begin", "n_gone", "place", both.alias("windows")), "line-windows")
    gone = judged.where(F.col("n_gone") > 0)
    gone = gone.select("doc_id", F.explode(F.sequence("begin", F.col("begin") + F.col("n_gone") - 1)).alias("place"))
    return gone.union(_repeated_windows(judged))


def _repeated_windows(judged: DataFrame) -> DataFrame:
    """``(doc_id, place)`` of the lines in windows of two that stood earlier.

    A window's first occurrence never lies in a chunk that goes, so it is always among these.
    """
    windows = judged.select("doc_id", F.col("place").alias("start"), F.posexplode("windows").alias("i", "window"))
    windows = windows.where(F.col("window").isNotNull()).select("doc_id", (F.col("start") + F.col("i")).alias("place"), "window")
    first = windows.groupBy(F.col("window").alias("first_window")).agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times")
    )
    first = staged(first.where(F.col("times") > 1), "first-windows")
    later = windows.join(first, F.col("window") == F.col("first_window")).where(
        F.struct("doc_id", "place") != F.col("first")
    )
    # Of a line that follows itself, the first two belong to the first occurrence.
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("place") == F.col("first.place") + 1)
    start = F.col("place") + F.when(overlaps, 1).otherwise(0)
    return later.select("doc_id", F.explode(F.sequence(start, F.col("place") + 1)).alias("place"))


def drop_repeated_lines(docs: DataFrame, *, length_column: str | None = "n_chars") -> DataFrame:
    """``docs`` with repeated passages of two or more lines taken out of their texts.

    Every row stays, with its columns; a text made up of repeats becomes empty.
    ``length_column``, where ``docs`` has it, follows the new text.  Null and empty
    texts, and rows without ``doc_id``, stay as they are.  Rows that repeat a
    ``doc_id`` count as one document.
    """
    gone = repeated_lines(with_lines(docs)).groupBy(F.col("doc_id").alias("changed_id"))
    gone = gone.agg(F.collect_set("place").alias("gone_places"))
    row = docs.select("doc_id", "text", F.struct("*").alias("row"))
    changed = row.join(gone, F.col("doc_id") == F.col("changed_id"), "left").select(
        "row", "gone_places", F.when(F.col("gone_places").isNotNull(), F.col("text")).alias("text")
    )
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.col("gone_places"))
    new = with_lines(changed, ("row", "gone_places")).select(
        "row", F.array_join(F.transform(kept, lambda i: F.element_at("lines", i)), "\n").alias("new_text")
    )
    replaced = {"text": F.col("new_text")}
    if length_column in docs.columns:
        replaced[length_column] = F.length("new_text").cast(docs.schema[length_column].dataType)
    old = {c: F.col("row").getField(c) for c in docs.columns}
    return new.select(
        *(F.when(F.col("new_text").isNotNull(), replaced[c]).otherwise(v).alias(c) if c in replaced else v.alias(c) for c, v in old.items())
    )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of several lines they repeat."""
    return drop_repeated_lines(read_source_table(spark, folder, "documents"))
