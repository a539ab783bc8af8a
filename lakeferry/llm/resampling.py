"""Draw documents so that the sample resembles a target text collection.

Words and pairs of words fall into hashed buckets.  A bucket gains weight where the
target uses it more than the documents do, and a document weighs as much as its
features on average.  Seeded Gumbel noise added to the weights makes taking the highest
scores a draw without replacement.

The lowest score drawn is found without sorting the documents.  Every partition names
the median of its remaining scores, and the median of these, weighted by how many
scores each stands for, splits the rest.  At least an eighth of it goes in each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.numbering import numbered
from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table

BUCKETS = 10_000
# Lower-cases A-Z and blanks every other byte below 128 that isn't a digit or a letter.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def feature_buckets(text: str | None, longest: int = 2) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of each run of 1 to ``longest`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    hashes = [crc32(w) for w in words]
    found = [hashes]
    for k in range(1, longest):  # a run's hash goes on from that of the run one word shorter
        hashes = list(map(crc32, words[k:], map(crc32, repeat(b" "), hashes)))
        found.append(hashes)
    return len(words), (np.fromiter(chain(*found), np.uint32) % BUCKETS).astype("<u2")


def text_features(table: DataFrame, *keep: str) -> DataFrame:
    """``(*keep, n_words, buckets)`` of every row's ``text``."""

    @F.pandas_udf("n_words long, buckets binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [feature_buckets(t) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _ in found], "buckets": [b.tobytes() for _, b in found]})

    return table.select(*keep, features("text").alias("f")).select(*keep, "f.*")


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets in batch["buckets"]:
            total += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of a whole table fall into each bucket."""
    counts = features.select("buckets").mapInPandas(_count_batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more the target uses each bucket, floored."""
    all_docs, all_target = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target))) for s, t in zip(docs.tolist(), target.tolist())]
    )


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise for a document, in thousandths; the same in every run with the same seed."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _middle(scores: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """The weighted median of some keys; a key comes first if its score is higher, then if its id is smaller."""
    order = np.lexsort((ids, -scores))
    reached = np.cumsum(sizes[order])
    at = order[np.searchsorted(reached, reached[-1] / 2)]
    return int(scores[at]), int(ids[at])


def _partition_medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each side of the last split, the number of keys in a partition and a median of its batches' medians."""
    medians = []
    for batch in batches:
        for side, keys in batch.groupby("side"):
            medians.append((side, len(keys), *_middle(keys["score"].to_numpy(), keys["id"].to_numpy(), np.ones(len(keys)))))
    yield _merge_medians(pd.DataFrame(medians, columns=["side", "n", "score", "id"], dtype="int64"))


def _merge_medians(medians: pd.DataFrame) -> pd.DataFrame:
    rows = [
        (side, part["n"].sum(), *_middle(part["score"].to_numpy(), part["id"].to_numpy(), part["n"].to_numpy()))
        for side, part in medians.groupby("side")
    ]
    return pd.DataFrame(rows, columns=["side", "n", "score", "id"], dtype="int64")


def _before(key: tuple[int, int]) -> Column:
    """Whether a row's key comes before ``key``."""
    score, doc = key
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("id") < doc))


def _after(key: tuple[int, int]) -> Column:
    score, doc = key
    return (F.col("score") < score) | ((F.col("score") == score) & (F.col("id") > doc))


def key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key at ``place``, from 1, among rows of ``score`` (highest first) and ``id`` (ties, smallest first).

    ``keys`` is read once a round, and there are about as many rounds as its row count
    has binary digits.  Only one median per partition and side reaches the driver.
    """
    left, side = keys, F.lit(1)
    pivot = None
    while True:
        rows = left.select(side.cast("long").alias("side"), "score", "id")
        found = _merge_medians(rows.mapInPandas(_partition_medians, "side long, n long, score long, id long").toPandas())
        sizes = dict(zip(found["side"], found["n"]))
        ahead, level = sizes.get(-1, 0), sizes.get(0, 0)
        if ahead < place <= ahead + level:
            return pivot
        if place <= ahead:
            left, chosen = left.where(_before(pivot)), -1
        else:
            left, chosen = left.where(_after(pivot)) if pivot else left, 1
            place -= ahead + level
        row = found[found["side"] == chosen].iloc[0]
        pivot = int(row["score"]), int(row["id"])
        side = F.when(_before(pivot), -1).when(_after(pivot), 1).otherwise(0)


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the documents with ``min_words`` words or more are drawn and ranked by
    score, ties to the smaller ``doc_id``; the others have a null ``rank``.  ``target``
    needs a ``text`` column only.  Null texts count as empty ones and weigh 0.  Repeated
    rows are documents of their own; rows without an id go first among equal scores.
    """
    features = staged(text_features(docs, "doc_id"), "features")
    gains = bucket_gains(bucket_counts(features), bucket_counts(text_features(target)))

    @F.pandas_udf("n_features long, weight long, noise long")
    def weigh(ids: pd.Series, buckets: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(b, "<u2") for b in buckets]
        return pd.DataFrame(
            {
                "n_features": [len(f) for f in found],
                "weight": [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found],
                "noise": [noise(int(i) if i else None, seed) for i in ids],
            }
        )

    weighed = features.select("doc_id", "n_words", weigh(F.col("doc_id").cast("string"), "buckets").alias("w"))
    scored = staged(
        weighed.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "w.n_features",
            "w.weight",
            (F.col("w.weight") + F.col("w.noise")).alias("score"),
            (F.col("n_words") >= min_words).alias("eligible"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        ),
        "scores",
    )
    wanted = scored.where("eligible").count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    undrawn = ~F.col("eligible") | _after(key_at(scored.where("eligible").select("score", "id"), wanted))
    drawn = numbered(scored.where(~undrawn), [F.desc("score"), "id"], "place")
    # Rows that tie with the last one drawn may be one too many.
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return drawn.select(*columns, rank.alias("rank")).union(scored.where(undrawn).select(*columns, F.lit(None).cast("long")))


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark's texts."""
    return resample(read_source_table(spark, folder, "documents"), read_source_table(spark, folder, "benchmark"))
