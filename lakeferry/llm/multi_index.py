"""Nearest neighbours through an inverted multi-index.

The two halves of every vector are quantised on their own, so ``k`` centroids for
each half make ``k * k`` cells.  A query walks the pairs of centroids from the nearest
on, by the sum of both halves' distances, with a heap, until the cells it has met hold
a given share of all vectors.  Those vectors are ranked by their exact score.

The vectors lie in blocks of neighbouring cells, and a query goes to the blocks that
hold any of its cells.  Each unit of work is one block against one part of the
queries: a matrix product that returns the best few of every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged
from lakeferry.llm.vectors import sample_vectors, usable_vectors
from lakeferry.sources.files import read_source_table

# Vectors in a block and queries in a part, about.
BLOCK = 4_096
QUERIES = 4_096


def centroids(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centres of ``rows`` by k-means; a centre left without rows stays where it is."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_centre(rows, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def walk_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: float) -> np.ndarray:
    """The cells nearest to a query that hold ``wanted`` vectors, nearest first.

    ``left`` and ``right`` are the query's distances to the centroids of either half,
    ``counts`` the vectors in each cell, ``len(right)`` cells to a row.
    """
    by_left, by_right = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    left, right = np.sort(left).tolist(), np.sort(right).tolist()
    width, sizes = len(right), counts.tolist()
    agenda = [(left[0] + right[0], 0, 0)]
    met, held = [], 0
    while agenda and held < wanted:
        _, i, j = heappop(agenda)
        cell = by_left[i] * width + by_right[j]
        if sizes[cell]:
            met.append(cell)
            held += sizes[cell]
        # Every pair is reached once: from its left neighbour, or down the first column.
        if j + 1 < width:
            heappush(agenda, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heappush(agenda, (left[i + 1] + right[0], i + 1, 0))
    return np.array(met, np.int64)


def _covered(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many of the runs of ``length`` blocks from ``first`` on cover each block."""
    end = first + length
    return np.cumsum(np.bincount(first, minlength=end.max() + 1) - np.bincount(end, minlength=end.max() + 1))


def _next_power(vectors: np.ndarray) -> np.ndarray:
    """The power of two above each vector's length."""
    return np.ldexp(1.0, np.frexp(np.linalg.norm(vectors, axis=1))[1])


def _best(queries: pd.DataFrame, block: pd.DataFrame, k: int, n_cells: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, among the cells it has met."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    block = block.sort_values("vec_id", ignore_index=True)
    ids, own = block["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    vectors = np.stack(block["embedding"].to_numpy()).astype(float)
    asked = np.stack(queries["embedding"].to_numpy()).astype(float)
    met = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in queries["cells"]]), axis=1, count=n_cells)
    # A matrix product may round equal vectors apart, so scores are rounded for the choice,
    # to a step that follows from the lengths of the two vectors, and summed up again, pair
    # by pair, for the result.
    step = np.ldexp(_next_power(asked)[:, None] * _next_power(vectors)[None, :], -40)
    rough = np.round(asked @ vectors.T / step) * step
    rough[(met[:, block["cell"].to_numpy()] == 0) | (own[:, None] == ids[None, :])] = -np.inf
    if len(ids) > k:
        least = -np.partition(-rough, k - 1, axis=1)[:, k - 1 : k]
        query, vector = np.nonzero((rough >= least) & (rough > -np.inf))
    else:
        query, vector = np.nonzero(rough > -np.inf)
    order = np.lexsort((ids[vector], -rough[query, vector], query))
    query, vector = query[order], vector[order]
    first = np.searchsorted(query, query)  # where each query's rows begin
    kept = np.arange(len(query)) - first < k
    query, vector = query[kept], vector[kept]
    score = (asked[query] * vectors[vector]).sum(1)
    return pd.DataFrame({"query_id": own[query], "vec_id": ids[vector], "score": score})


def nearest(
    table: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    n_centroids: int = 64,
    share: float = 0.65,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``.  Nearest means the largest inner
    product, in double precision; ties go to the smaller ``vec_id``; a query's own id
    is no answer to it.  A query gets fewer rows only if fewer vectors were met.
    Vectors that ``usable_vectors`` leaves out, or of another length than most, take no
    part on either side; rows that repeat a ``vec_id`` count once.

    The centroids are fitted on ``sample_rows`` vectors; all vectors are indexed.
    ``share`` is the part of them that each query looks at, at least: it sets recall.
    """
    rows = usable_vectors(table)
    sample = sample_vectors(rows, sample_rows, seed)
    layout = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return table.sparkSession.createDataFrame([], layout)
    dim, rng = sample.shape[1], np.random.default_rng(seed)
    half = dim // 2
    left, right = centroids(sample[:, :half], n_centroids, rng), centroids(sample[:, half:], n_centroids, rng)
    n_cells = len(left) * len(right)

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        found = np.stack(vectors.to_numpy()).astype(float)
        return pd.Series(nearest_centre(found[:, :half], left) * len(right) + nearest_centre(found[:, half:], right))

    usual = F.size("embedding") == dim
    index = staged(rows.where(usual).select("vec_id", "embedding", cell("embedding").alias("cell")), "index")
    counts = np.zeros(n_cells, np.int64)
    for found in index.groupBy("cell").count().collect():  # n_centroids ** 2 rows at most
        counts[found["cell"]] = found["count"]
    # Cells in a row share blocks; a crowded cell has several to itself.
    first_block = (np.cumsum(counts) - counts) // BLOCK
    n_blocks = (np.cumsum(counts) - 1) // BLOCK - first_block + 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            asked = np.stack(batch["embedding"].to_numpy()).astype(float)
            # The larger the inner product, the nearer.
            far_left, far_right = -asked[:, :half] @ left.T, -asked[:, half:] @ right.T
            met = [walk_cells(a, b, counts, max(share * counts.sum(), k + 1)) for a, b in zip(far_left, far_right)]
            marks = np.zeros((len(batch), n_cells), np.uint8)
            for row, cells in zip(marks, met):
                row[cells] = 1
            # Blocks in use from a cell's first to its last: count where such runs begin and end.
            blocks = [np.flatnonzero(_covered(first_block[c], n_blocks[c])) for c in met]
            yield pd.DataFrame(
                {
                    "query_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    "cells": [x.tobytes() for x in np.packbits(marks, axis=1)],
                    "blocks": blocks,
                }
            )

    vector = rows.schema["embedding"].dataType.simpleString()
    asked = usable_vectors(queries).where(usual)
    parts = max(1, -(-asked.count() // QUERIES))
    part = F.pmod(F.xxhash64("query_id", F.lit(seed)), F.lit(parts)).cast("int").alias("part")
    sent = asked.mapInPandas(ask, f"query_id long, embedding {vector}, cells binary, blocks array<int>").select(
        "query_id", "embedding", "cells", part, F.explode("blocks").alias("block")
    )
    place = pd.DataFrame({"cell": np.arange(n_cells), "first": first_block, "blocks": n_blocks})[counts > 0]
    cells = F.broadcast(table.sparkSession.createDataFrame(place, "cell int, first int, blocks int"))  # n_centroids ** 2 rows at most
    spread = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col("blocks")).cast("int")
    held = index.join(cells, "cell").select(
        "vec_id",
        "embedding",
        "cell",
        (F.col("first") + spread).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    found = (
        sent.groupBy("block", "part")
        .cogroup(held.groupBy("block", "part"))
        .applyInPandas(lambda q, v: _best(q, v, k, n_cells), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector id."""
    table = read_source_table(spark, folder, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % 20 == 0))
