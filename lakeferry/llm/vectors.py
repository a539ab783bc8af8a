"""What the operators on embedding vectors have in common."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.sampling import seeded_sample


def usable_vectors(table: DataFrame, *keep: str) -> DataFrame:
    """``(vec_id, *keep, embedding)``, one row per ``vec_id``, of the vectors that can be compared.

    Left out are vectors without id, null ones, empty ones, those of zeros only, and
    those that hold a null or a value that isn't finite.  Of rows that share an id the
    smallest counts.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = table.select("vec_id", *keep, "embedding").where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )
    first = rows.groupBy("vec_id").agg(F.min(F.struct(*keep, "embedding")).alias("row"))
    return first.select("vec_id", "row.*")


def sample_vectors(rows: DataFrame, size: int, seed: int) -> np.ndarray:
    """Up to ``size`` vectors, first in a seeded hash order of their ids, as a matrix of doubles.

    Only vectors of the most frequent length are returned.
    """
    picked = seeded_sample(rows.select("vec_id", "embedding"), "vec_id", size, seed)
    found = [np.asarray(r.embedding, float) for r in picked.select("embedding").collect()]
    if not found:
        return np.zeros((0, 1))
    lengths = [len(x) for x in found]
    usual = max(set(lengths), key=lambda n: (lengths.count(n), n))
    return np.stack([x for x in found if len(x) == usual])
