"""Grade documents by quality with an ordinal cumulative-link regression.

Ratings are ordered grades ``0 < 1 < ... < K``.  One weight vector over hashed
text features gives a document's score ``s``; ordered thresholds ``t_1 < ... <
t_K`` turn it into tail probabilities ``P(grade >= k) = sigmoid(s - t_k)``, whose
sum is the expected grade.  The weights are fitted on the driver with numpy over
a bounded sample of rated documents; scoring covers every document on the
executors.

Features are presence marks: each distinct word without its edge punctuation,
the first four letters of each, each distinct word shape (letter case and trailing symbols), and how often words
repeat.  They are hashed to 64 bits.  Only marks of lower grades, those
more frequent there by ``min_z`` standard errors, get a weight, and it is never
positive: plain words, however many, can't outweigh a mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakeferry.llm.sampling import seeded_sample
from lakeferry.sources.files import read_source_table

# Words whose features one task remembers before it starts afresh.
MEMO_WORDS = 400_000


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature hash and one ascending threshold per grade above 0."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1..K, one row per score."""
        return 1.0 / (1.0 + np.exp(-np.clip(scores[:, None] - self.thresholds[None, :], -60, 60)))


def _hash(feature: str) -> int:
    return xxhash.xxh64_intdigest(feature.encode("utf-8", "surrogatepass")) >> 1


def _word_features(word: str) -> tuple[int, int, int]:
    """The hashed core, opening letters and shape of one whitespace-separated word."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    core = word[start:end]
    case = "upper" if core.isupper() and len(core) > 1 else "lower" if core[1:].islower() or not core[1:] else "other"
    lower = core.lower()
    return _hash("w " + lower), _hash("p " + lower[:4]), _hash(f"s {case} {word[end:][:4]}" if core else f"s none {word[:4]}")


def _text_features(n_words: int, n_distinct: int) -> int:
    """The hashed repetition band: distinct words against what a text of that length usually has."""
    band = round(8 * np.log(n_distinct) / np.log(n_words)) if n_words > 8 else -1
    return _hash(f"r {band}")


def _features(text: str | None) -> np.ndarray:
    words = (text or "").split()
    distinct = set(words)
    found = {_text_features(len(words), max(1, len(distinct)))}
    for word in distinct:
        found.update(_word_features(word))
    return np.fromiter(found, np.int64, len(found))


@F.pandas_udf(ArrayType(LongType()))
def _feature_arrays(texts: pd.Series) -> pd.Series:
    return texts.map(_features)


def _telling(rows: np.ndarray, index: np.ndarray, above: np.ndarray, min_z: float) -> np.ndarray:
    """Which features are clearly more frequent below some cut between grades than above it."""
    n = len(above)
    counts = np.bincount(index).astype(float)
    telling = np.zeros(len(counts), bool)
    for side in above.T:
        high = side.sum()
        if 0 < high < n:
            on_high = np.bincount(index, side[rows])
            rate = counts / n
            spread = np.sqrt(np.maximum(rate * (1 - rate), 0.5 / n) * (1 / high + 1 / (n - high)))
            telling |= (counts - on_high) / (n - high) - on_high / high >= min_z * spread
    return telling


def fit_ordinal(
    features: list[np.ndarray], grades: np.ndarray, n_grades: int, *, min_z: float = 3.0, l2: float = 1e-6, steps: int = 3000
) -> OrdinalModel:
    """Fit weights and thresholds by Adam on the mean cumulative-link loss.

    ``features`` holds each document's distinct feature hashes, ``grades`` its
    integer grade in ``0..n_grades - 1``.  No rated documents at all give a model
    without weights whose tail probabilities are one half.
    """
    cuts = n_grades - 1
    if not len(grades):
        return OrdinalModel({}, np.zeros(cuts))
    names, index = np.unique(np.concatenate(features), return_inverse=True)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    above = (grades[:, None] > np.arange(cuts)[None, :]).astype(float)
    kept = _telling(rows, index, above, min_z)[index]
    names_kept, cols = np.unique(index[kept], return_inverse=True)
    rows, n_cols = rows[kept], len(names_kept)
    rate = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    base = np.log((1 - rate) / rate)
    # The first threshold and the logarithms of the gaps, so that order always holds.
    param = np.concatenate([np.zeros(n_cols), base[:1], np.log(np.maximum(np.diff(base), 1e-2))])
    mean, square = np.zeros_like(param), np.zeros_like(param)
    for step in range(1, steps + 1):
        gaps = np.exp(param[n_cols + 1 :])
        thresholds = param[n_cols] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, param[:n_cols][cols], len(features))
        error = 1.0 / (1.0 + np.exp(-np.clip(scores[:, None] - thresholds, -60, 60))) - above
        slope = np.bincount(cols, error.sum(1)[rows], n_cols) / len(features) + l2 * param[:n_cols]
        per_cut = -error.mean(0)
        tail = np.cumsum(per_cut[::-1])[::-1]
        grad = np.concatenate([slope, tail[:1], tail[1:] * gaps])
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad * grad - square)
        param -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        np.minimum(param[:n_cols], 0.0, out=param[:n_cols])
    gaps = np.exp(param[n_cols + 1 :])
    thresholds = param[n_cols] + np.concatenate([[0.0], np.cumsum(gaps)])
    return OrdinalModel(dict(zip(names[names_kept].tolist(), param[:n_cols].tolist())), thresholds)


def train(
    docs: DataFrame, ratings: DataFrame, n_grades: int, *, max_rows: int = 8_000, max_chars: int = 200_000, seed: int = 7
) -> OrdinalModel:
    """Fit on a bounded sample of rated documents.

    ``ratings`` has ``doc_id`` and an integer ``grade``; rows without either, or
    with a grade outside ``0..n_grades - 1``, are ignored.  The sample is the
    ``max_rows`` ratings first in a seeded hash order; rated texts of more than
    ``max_chars`` characters take no part in fitting (they are scored like all
    others).
    """
    rated = ratings.select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("rated_grade"))
    usable = rated.where(F.col("rated_id").isNotNull() & F.col("rated_grade").between(0, n_grades - 1))
    sample = seeded_sample(usable, "rated_id", max_rows, seed)
    rows = (
        docs.select("doc_id", "text")
        .where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
        .join(F.broadcast(sample), F.col("doc_id") == F.col("rated_id"))  # at most max_rows rows
        .select("doc_id", "rated_grade", _feature_arrays("text").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("rated_grade", "ascending")])
        .combine_chunks()
    )
    lists = rows["features"].combine_chunks()
    hashes, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    features = [hashes[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return fit_ordinal(features, rows["rated_grade"].to_numpy().astype(int), n_grades)


def _score(text: str | None, weights: dict[int, float], memo: dict[str, tuple[int, ...]]) -> float:
    """The sum of the weights of a whole text's distinct features; ``memo`` keeps those of words met before."""
    words = (text or "").split()
    distinct = set(words)
    seen = {_text_features(len(words), max(1, len(distinct)))}
    for word in distinct:
        if (known := memo.get(word)) is None:
            if len(memo) >= MEMO_WORDS:
                memo.clear()
            known = memo[word] = tuple(f for f in _word_features(word) if f in weights)
        seen.update(known)
    return sum(weights.get(f, 0.0) for f in sorted(seen))


def tail_probabilities(model: OrdinalModel, text: Column | str = "text") -> Column:
    """P(grade >= k) for k = 1..K of each text, as an array; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def tails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            scores = np.fromiter((_score(t, model.weights, memo) for t in texts), float, len(texts))
            yield pd.Series(list(model.tails(scores)))

    return tails(text)


def grade(docs: DataFrame, model: OrdinalModel, *, min_grade: int, min_probability: float = 0.7) -> DataFrame:
    """``(doc_id, expected_grade, tails, kept)`` for every document.

    ``kept`` says whether ``P(grade >= min_grade)`` reaches ``min_probability``.
    Null and empty texts are graded like any text without words; repeated rows
    each get their row; other columns of ``docs`` are ignored.
    """
    scored = docs.select("doc_id", tail_probabilities(model).alias("tails"))
    return scored.select(
        "doc_id",
        F.aggregate("tails", F.lit(0.0), lambda a, x: a + x).alias("expected_grade"),
        "tails",
        (F.element_at("tails", min_grade) >= min_probability).alias("kept"),
    )


def select_quality(docs: DataFrame, model: OrdinalModel, *, min_grade: int, min_probability: float = 0.7) -> DataFrame:
    """The documents that reach ``min_grade`` with ``min_probability``, all columns as they are."""
    return docs.where(F.element_at(tail_probabilities(model, docs["text"]), min_grade) >= min_probability)


# Grades made from the two yes/no labels: junk, abusive but well formed, good.
GRADES = 3
GOOD = 2


def graded_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for poor quality, 1 for good but toxic, 2 for good and clean; unlabelled rows go."""
    value = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", value.alias("grade")).where(F.col("grade").isNotNull())


def run_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted on the labelled ones."""
    docs = read_source_table(spark, folder, "documents")
    model = train(docs, graded_labels(read_source_table(spark, folder, "labels")), GRADES)
    return grade(docs, model, min_grade=GOOD)
