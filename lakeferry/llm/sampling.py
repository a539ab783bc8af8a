"""Samples of a fixed size that a model can be fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Up to ``size`` rows, first in the order of a seeded hash of ``key``.

    Rows further down that order than the sample can reach are filtered out first.
    So what tasks hand over for sorting stays about as large as the sample, however
    large the table.
    """
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)
    reach = (size + 6 * size**0.5 + 10) / max(1, rows.count())
    return rows.where(place < reach).orderBy(place, key).limit(size)
