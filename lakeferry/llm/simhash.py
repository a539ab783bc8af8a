"""Near-duplicate documents by SimHash fingerprints, joined in a binary trie.

A document's 64-bit fingerprint sums up the hashes of its word shingles; texts
that share most shingles differ in few bits.  Fingerprints within a small Hamming
distance are found by walking a binary trie against itself: a pair of nodes splits
into pairs of their children, the bits on which the two sides differ are added up,
and the pair is given up once they exceed the distance allowed.

Of ``d + 1`` bit blocks two fingerprints within ``d`` bits agree on one at least.
So the walk runs over ``d + 1`` rotations of the trie, each with another block on
top, and starts below that block where both sides are the same node.  These nodes
are the units of work that Spark deals out.  A node that holds very many
fingerprints is first split further, into the node pairs below it that are still
within the distance, until every unit fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeferry.llm.components import connected_components, stars
from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table

BITS = 64
# Words hashed at once, node pairs walked at once, and bits by which a crowded node is split.
WORDS_AT_ONCE = 65_536
PAIRS_AT_ONCE = 1_000_000
SPLIT_BITS = 4
UNIT = ["turn", "depth", "left", "right"]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text, 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words.  A bit is
    set if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start : min(start + WORDS_AT_ONCE, total) + shingle - 1]
        count = max(1, len(part) - shingle + 1)
        joined = map(b" ".join, zip(*(part[k : k + count] for k in range(min(shingle, len(part))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf(LongType())
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def walk(values: np.ndarray, starts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``values`` within ``max_distance`` bits, by a paired walk of the trie.

    A trie node is a range of ``values`` that share their leading bits.  ``starts``
    has one row per node pair to walk: left range, right range, depth, and bits in
    which the two sides differ so far.  Values are sorted and distinct within a unit.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = [starts]
    while waiting:
        pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            waiting += [pairs[:half], pairs[half:]]
            continue
        a, a_end, b, b_end, depth, errors = pairs.T
        leaf = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaf], b[leaf]
        close = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        found.append((left[close], right[close]))
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        a, a_end, b, b_end, depth, errors = pairs.T
        same = a == b
        a_mid, b_mid = _middle(values, a, a_end, depth), _middle(values, b, b_end, depth)
        deeper = depth + 1
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, deeper, errors], 1),
                np.stack([a_mid, a_end, b_mid, b_end, deeper, errors], 1),
                np.stack([a, a_mid, b_mid, b_end, deeper, errors + 1], 1),
                np.stack([a_mid, a_end, b, b_mid, deeper, errors + 1], 1)[~same],
            ]
        )
        a, a_end, b, b_end, depth, errors = children.T
        alone = (a == b) & (a_end - a == 1)
        waiting.append(children[(a < a_end) & (b < b_end) & (errors <= max_distance) & ~alone])
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _middle(values: np.ndarray, start: np.ndarray, end: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Where each sorted range passes from a 0 to a 1 in the bit at ``depth``, by bisection."""
    low, high = start.copy(), end.copy()
    shift = (BITS - 1 - depth).astype(np.uint64)
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = (values[np.minimum(mid, len(values) - 1)] >> shift) & np.uint64(1) == 1
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def _unit_links(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links within whole units of work; each linked group is returned as a star."""
    rows = rows.assign(value=rows["value"].to_numpy().view(np.uint64)).sort_values([*UNIT, "value"], ignore_index=True)
    values = rows["value"].to_numpy(np.uint64)
    keys = rows[UNIT].to_numpy()
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
    end = np.r_[first[1:], len(rows)]
    depth, left, right = keys[first, 1], keys[first, 2], keys[first, 3]
    # Both sides of a unit lie next to each other, the smaller prefix first.
    own = (values >> (BITS - keys[:, 1]).astype(np.uint64)).astype(np.int64) == keys[:, 2]
    middle = first + np.add.reduceat(own.astype(np.int64), first)
    same = left == right
    starts = np.stack(
        [first, np.where(same, end, middle), np.where(same, first, middle), end, depth, np.bitwise_count(left ^ right)], 1
    ).astype(np.int64)
    starts = starts[(starts[:, 0] < starts[:, 1]) & (starts[:, 2] < starts[:, 3]) & (~same | (end - first > 1))]
    root = stars(len(rows), *walk(values, starts, max_distance)) if len(starts) else np.arange(len(rows))
    ids = rows["doc_id"].to_numpy()
    tied = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})


def _links_in_units(batches: Iterator[pd.DataFrame], max_distance: int, rows_at_once: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows_at_once:
            rows = pd.concat(held, ignore_index=True)
            last = (rows[UNIT] == rows[UNIT].iloc[-1]).all(axis=1)
            if not last.all():
                yield _unit_links(rows[~last], max_distance)
                rows = rows[last]
            held = [rows]
    if held and sum(map(len, held)):
        yield _unit_links(pd.concat(held, ignore_index=True), max_distance)


def _split(units: DataFrame, max_distance: int) -> DataFrame:
    """Replace units by the node pairs ``SPLIT_BITS`` further down that are within the distance."""
    down = F.expr(f"shiftrightunsigned(value, cast({BITS - SPLIT_BITS} - depth as int))")
    pairs = units.withColumn("node", down).withColumn(
        "other",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit((1 << SPLIT_BITS) - 1)),
                # The other side's node: below the same unit, on the side this value is not on.
                lambda bits: F.when(
                    F.shiftrightunsigned(down, SPLIT_BITS) == F.col("left"), F.shiftleft("right", SPLIT_BITS) + bits
                ).otherwise(F.shiftleft("left", SPLIT_BITS) + bits),
            )
        ),
    )
    return pairs.where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance).select(
        "turn",
        (F.col("depth") + SPLIT_BITS).alias("depth"),
        F.least("node", "other").alias("left"),
        F.greatest("node", "other").alias("right"),
        "value",
        "doc_id",
    )


def near_links(prints: DataFrame, max_distance: int = 2, *, max_unit: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct ``bits`` and a ``doc_id`` for each.  Every two
    fingerprints that close are connected through the links returned, though not
    always directly.
    """
    blocks = max_distance + 1
    offsets = [BITS * k // blocks for k in range(blocks + 1)]
    turns = [
        F.struct(
            F.lit(k).cast("long").alias("turn"),
            F.lit(offsets[k + 1] - offsets[k]).cast("long").alias("depth"),
            (F.shiftleft("bits", offsets[k]).bitwiseOR(F.shiftrightunsigned("bits", BITS - offsets[k])) if k else F.col("bits")).alias("value"),
        )
        for k in range(blocks)
    ]
    node = F.expr(f"shiftrightunsigned(value, cast({BITS} - depth as int))")
    units = (
        prints.select("doc_id", F.explode(F.array(*turns)).alias("t"))
        .select("doc_id", "t.*")
        .select("turn", "depth", node.alias("left"), node.alias("right"), "value", "doc_id")
    )
    while True:
        crowded = units.groupBy(*UNIT).count().where(F.col("count") > max_unit).drop("count")
        crowded = staged(crowded, "crowded")
        if crowded.isEmpty():
            break
        # One row per max_unit rows at most.
        units = staged(
            units.join(F.broadcast(crowded), UNIT, "left_anti").unionByName(
                _split(units.join(F.broadcast(crowded), UNIT, "left_semi"), max_distance)
            ),
            "units",
        )
    return (
        units.repartition(*UNIT)
        .sortWithinPartitions(*UNIT)
        .mapInPandas(lambda batches: _links_in_units(batches, max_distance, max_unit), "a long, b long")
    )


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.  Null
    and empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows each get their row.  A row without ``doc_id`` takes the component of its
    fingerprint, null if no other document has it.
    """
    marks = staged(fingerprints(docs, shingle), "fingerprints")
    prints = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    known = prints.where(F.col("first_id").isNotNull()).select("bits", F.col("first_id").alias("doc_id"))
    groups = connected_components(near_links(known, max_distance))
    classes = prints.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("bits").alias("class_bits"), F.coalesce("component", "first_id").alias("component_id")
    )
    # Read from files, both sides are shuffled for the join, so Spark can split a very common fingerprint.
    return marks.join(staged(classes, "classes"), F.col("bits") == F.col("class_bits")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    All columns stay as they are.  Rows that repeat a ``doc_id`` are one document
    and share its fate; rows without a ``doc_id`` stay.
    """
    gone = (
        near_duplicates(docs, shingle=shingle, max_distance=max_distance)
        .where(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias("gone_id"))
    )
    return docs.join(gone, docs["doc_id"] == F.col("gone_id"), "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(read_source_table(spark, folder, "documents"))
