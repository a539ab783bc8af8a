"""Remove passages that other documents hold as well, wherever they stand in a text.

A gear hash rolls over the bytes of a text, and the text is cut wherever some of its
bits are zero.  They depend on the last 13 bytes only, so text inserted elsewhere
never moves a cut, and equal passages fall into equal chunks but for their edges.

Single chunks are a few words long and may repeat by chance.  So every two neighbouring
chunks are known by a 64-bit digest, with the place where they first stood together: in
the document with the smallest id, or earlier in the same text.  Only a run of such pairs
that stood in one document in just this order, and is long enough, is a repeat and goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table

GEAR = np.random.default_rng(20).integers(0, 2**16, 256, dtype=np.uint16)
# Bits 8 to 12 of the hash decide: one place in 32 is a cut, after a look at 13 bytes.
SHIFT, MASK, WINDOW = np.uint16(8), np.uint16(31), 13
ROWS_AT_ONCE = 200
# Where addresses within the text at hand begin, beyond those of other documents.
OWN = 2**62


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end in some bytes, in ascending order; never within a character."""
    rolled = GEAR[data]
    for back in (1, 2, 4, 8):  # hashes over 2, 4, 8 and 16 bytes
        rolled[back:] += rolled[:-back] << np.uint16(back)
    found = np.flatnonzero((rolled >> SHIFT) & MASK == 0) + 1
    found = found[found < len(data)]
    return found[(data[found] & 0xC0) != 0x80]


def chunk_texts(texts: list[str | None]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """For each text its bytes, where its chunks begin and end, and a digest of every two neighbouring chunks.

    A text of one chunk has the digest of that chunk.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(b) for b in encoded])
    all_cuts = cuts(np.frombuffer(b"".join(encoded), np.uint8))
    places = np.searchsorted(all_cuts, ends)
    before = 0
    for data, end, first, last in zip(encoded, ends, np.append(0, places[:-1]), places):
        own = all_cuts[first:last] - before
        # The first cuts would depend on the text before this one.
        edges = [0, *own[(own >= WINDOW) & (own < len(data))].tolist(), len(data)] if data else [0]
        yield data, edges, [xxhash.xxh3_64_intdigest(data[a:b]) - 2**63 for a, b in zip(edges, edges[2:] or edges[1:])]
        before = end


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for large in batches:
        for start in range(0, large.num_rows, ROWS_AT_ONCE):
            batch = large.slice(start, ROWS_AT_ONCE)
            own = [dict(zip(reversed(digests), range(len(digests) - 1, -1, -1))) for _, _, digests in chunk_texts(batch["text"].to_pylist())]
            columns = {
                "doc_id": batch["doc_id"],
                "digest": pa.array([list(pairs) for pairs in own], pa.list_(pa.int64())),
                "place": pa.array([list(pairs.values()) for pairs in own], pa.list_(pa.int32())),
            }
            yield pa.RecordBatch.from_pydict(columns)


def repeated_runs(edges: list[int], digests: list[int], known: dict[int, int], min_run: int) -> list[tuple[int, int]]:
    """Where the runs of at least ``min_run`` bytes that stood elsewhere, or earlier in this text, begin and end.

    ``known`` gives pairs of chunks the address where they stood first; addresses in a row
    mean neighbours in one document.  A pair that stood first somewhere else doesn't end a
    run, as long as the pairs around it cover its chunks.
    """
    ends = edges[2:] or edges[1:]
    seen: dict[int, int] = {}
    latest: dict[int, list[int]] = {}  # by how far the address is ahead, a run's first and last pair
    runs = []
    for place, digest in enumerate(digests):
        for address in (known.get(digest), seen.get(digest)):
            if address is None:
                continue
            run = latest.get(address - place)
            if run and place - run[1] <= 2:
                run[1] = place
            else:
                latest[address - place] = run = [place, place]
                runs.append(run)
        seen[digest] = OWN + place
    stretches = ((edges[first], ends[last]) for first, last in runs)
    return sorted((begin, end) for begin, end in stretches if end - begin >= min_run)


def without(data: bytes, stretches: list[tuple[int, int]]) -> bytes:
    """``data`` without some stretches, in order of where they begin; they may overlap."""
    kept, done = [], 0
    for begin, end in stretches:
        kept.append(data[done : max(begin, done)])
        done = max(end, done)
    return b"".join([*kept, data[done:]])


def _clean(batches: Iterator[pa.RecordBatch], min_run: int) -> Iterator[pa.RecordBatch]:
    for large in batches:
        for start in range(0, large.num_rows, ROWS_AT_ONCE):
            batch = large.slice(start, ROWS_AT_ONCE)
            texts = batch["text"].to_pylist()
            found, gone = [], []
            for text, common, addresses, (data, edges, digests) in zip(texts, batch["digest"], batch["address"], chunk_texts(texts)):
                known = dict(zip(common.as_py() or (), addresses.as_py() or ()))
                new = without(data, repeated_runs(edges, digests, known, min_run)).decode("utf-8", "surrogatepass")
                found.append(None if text is None else new)
                gone.append(len(text or "") - len(new))
            columns = {"doc_id": batch["doc_id"], "text": pa.array(found, pa.string()), "n_removed": pa.array(gone, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """``(known_id, known)``: per document the pairs of chunks that a smaller ``doc_id`` has too, with their addresses."""
    own = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    rows = staged(own.mapInArrow(_digests, "doc_id long, digest array<long>, place array<int>"), "digests")
    pairs = rows.select("doc_id", F.explode(F.arrays_zip("digest", "place")).alias("pair")).select("doc_id", "pair.*")
    common = (
        pairs.groupBy(F.col("digest").alias("common"))
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.min_by("place", "doc_id").alias("place"))
        .where(F.col("first_id") < F.col("last_id"))
        .select("common", "first_id", (F.shiftright(F.xxhash64("first_id"), 2) + F.col("place")).alias("address"))
    )
    # Read from files, both sides are shuffled for the join, so Spark can split a very common pair.
    later = pairs.join(staged(common, "common-pairs"), (F.col("digest") == F.col("common")) & (F.col("doc_id") > F.col("first_id")))
    return later.groupBy(F.col("doc_id").alias("known_id")).agg(F.collect_list(F.struct("digest", "address")).alias("known"))


def drop_repeated_passages(docs: DataFrame, *, min_run: int = 64) -> DataFrame:
    """``(doc_id, text, n_removed)`` for every document, ``n_removed`` in characters.

    Passages of ``min_run`` bytes or more that stood earlier in the corpus go, but for
    up to a chunk at each end; the document with the smallest id keeps its passage.
    Null texts stay null, and a text may become empty.  Rows that repeat a ``doc_id``
    count as one document; rows without one lose only what they repeat themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    both = texts.join(repeated_pairs(texts), F.col("doc_id") == F.col("known_id"), "left")
    return both.select("doc_id", "text", "known.digest", "known.address").mapInArrow(
        lambda batches: _clean(batches, min_run), "doc_id long, text string, n_removed long"
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages they repeat."""
    return drop_repeated_passages(read_source_table(spark, folder, "documents"))
