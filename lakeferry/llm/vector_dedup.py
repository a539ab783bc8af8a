"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction at a random
place near the middle.  Vectors close to a split go to both sides, so that near ones
stay together, and several trees make up for the few that still part.  Vectors that
meet in a leaf are compared exactly.  Equal vectors are compared as one and counted as many.

A pair may meet in many leaves but is counted in one: every vector carries the list
of its leaves, and the pair belongs to the first leaf both have.  So a leaf returns
sums and star-shaped links, a row or two for each vector, and never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.components import connected_components, stars
from lakeferry.llm.staging import staged
from lakeferry.llm.vectors import sample_vectors, usable_vectors
from lakeferry.sources.files import read_source_table

# Sample vectors below which a node is not split, and vectors of a leaf compared at once.
LEAF_SAMPLE = 16
LEAF_ROWS = 500
BLOCK = 1_000


@dataclass(frozen=True)
class Tree:
    """Directions and thresholds of the inner nodes; ``low`` and ``high`` name the nodes below.

    A leaf has no node below it: -1.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def grow_tree(sample: np.ndarray, n_rows: int, rng: np.random.Generator) -> Tree:
    """Split the sample until a node stands for ``LEAF_ROWS`` of ``n_rows`` vectors or has few samples left."""
    least = max(LEAF_SAMPLE, LEAF_ROWS * len(sample) / max(n_rows, 1))
    directions, thresholds, below = [], [], []
    waiting: list[tuple[np.ndarray, int, int]] = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        members, parent, side = waiting.pop()
        node = len(thresholds)
        if parent >= 0:
            below[parent][side] = node
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        places = sample[members] @ direction
        cut = float(np.quantile(places, rng.uniform(0.4, 0.6))) if len(members) else 0.0
        left = places <= cut
        directions.append(direction)
        thresholds.append(cut)
        below.append([-1, -1])
        if len(members) > least and 0 < left.sum() < len(members):
            waiting += [(members[left], node, 0), (members[~left], node, 1)]
    return Tree(np.array(directions), np.array(thresholds), *np.array(below).T)


def leaves_of(tree: Tree, rows: np.ndarray, margin: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that rows reach, with the indices of those rows."""
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        node, members = waiting.pop()
        if not len(members):
            continue
        if tree.low[node] < 0:
            yield node, members
            continue
        ahead = rows[members] @ tree.directions[node] - tree.thresholds[node]
        waiting += [(tree.low[node], members[ahead <= margin]), (tree.high[node], members[ahead > -margin])]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_meeting(rows: pd.DataFrame, leaf: int) -> np.ndarray:
    """For every pair of rows, whether ``leaf`` is the first that both are in."""
    earlier = [x[x < leaf] for x in rows["leaves"]]
    _, column = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(rows), column.max(initial=-1) + 1), np.float32)
    held[np.repeat(np.arange(len(rows)), [len(x) for x in earlier]), column] = 1
    return held @ held.T == 0


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one unit of work: per vector how many, and the smallest one it is tied to."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    vectors = _unit(rows["embedding"])
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if rows["block"].iloc[0] != rows["other"].iloc[0]:  # two blocks of a large leaf: only across
        side = rows["own"].to_numpy()
        near &= side[:, None] != side[None, :]
    near &= _first_meeting(rows, rows["leaf"].iloc[0])
    ids = rows["vec_id"].to_numpy()
    root = stars(len(rows), *np.nonzero(np.triu(near)))
    links = near @ rows["copies"].to_numpy()
    return pd.DataFrame({"vec_id": ids, "tied_to": ids[root], "links": links})[links > 0]


def _leaf_links(rows: DataFrame, dim: int, min_cosine: float, trees: int, sample_rows: int, seed: int) -> DataFrame:
    """Links among ``rows``, vectors of ``dim`` numbers: sums and stars from all leaves of a new forest."""
    sample = sample_vectors(rows, sample_rows, seed)
    n_rows = rows.count()
    rng = np.random.default_rng(seed)
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    forest = [grow_tree(unit, n_rows, rng) for _ in range(trees)]
    first = np.cumsum([0, *(len(t.thresholds) for t in forest)])
    # About half of how far two vectors at the limit lie apart along a random direction.
    margin = 0.5 * np.sqrt(2 * (1 - min_cosine) / dim)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _unit(batch["embedding"])
            found = [(first[k] + leaf, members) for k, t in enumerate(forest) for leaf, members in leaves_of(t, vectors, margin)]
            leaf = np.repeat([leaf for leaf, _ in found], [len(m) for _, m in found])
            member = np.concatenate([m for _, m in found])
            order = np.lexsort((leaf, member))
            ends = np.cumsum(np.bincount(member, minlength=len(batch)))[:-1]
            yield batch.assign(leaves=np.split(leaf[order], ends))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = staged(rows.mapInPandas(place, f"{fields}, leaves array<long>"), "placed")
    spread = placed.select("*", F.explode("leaves").alias("leaf"))
    blocks = spread.groupBy(F.col("label").alias("l"), F.col("leaf").alias("f")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    # Read from files, both sides are shuffled for the join, so Spark can split a crowded leaf.
    sized = spread.join(staged(blocks, "leaf-blocks"), (F.col("label") == F.col("l")) & (F.col("leaf") == F.col("f")))
    own = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col("blocks")).cast("int")
    paired = sized.withColumn("own", own).select(
        *rows.columns, "leaves", "leaf", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    )
    units = paired.withColumn("block", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
    return staged(
        units.groupBy("label", "leaf", "block", "other").applyInPandas(
            lambda unit: _compare(unit, min_cosine), "vec_id long, tied_to long, links long"
        ),
        "links",
    )


def near_vectors(
    table: DataFrame, *, min_cosine: float = 0.98, trees: int = 4, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``table``.

    Two vectors with equal labels and lengths are linked if their cosine, in double
    precision, is at least ``min_cosine``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable, ``kept`` says whether
    that is the vector itself.  Vectors without a label, and those ``usable_vectors``
    leaves out, have no links.  Rows that repeat a ``vec_id`` count as one vector and get
    the same result.

    Of equal vectors one is compared, so a mass of copies costs no more than a count.
    Every length, of which a table has few, gets trees of its own, with splits chosen on
    ``sample_rows`` vectors.  A leaf that holds very many rows all the same, such as a
    dense cluster, is compared in pairs of blocks.
    """
    labelled = table.where(F.col("label").isNotNull())
    rows = staged(usable_vectors(labelled, "label"), "vectors")
    equal = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = staged(equal, "distinct-vectors")
    size = F.size("embedding")
    found = table.sparkSession.createDataFrame([], "vec_id long, tied_to long, links long")
    for dim in sorted(r[0] for r in distinct.select(size).distinct().collect()):
        found = found.union(_leaf_links(distinct.where(size == dim), dim, min_cosine, trees, sample_rows, seed))
    counts = found.groupBy(F.col("vec_id").alias("linked_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tied_to").alias("b")))
    linked = staged(counts.join(groups, F.col("linked_id") == F.col("node")), "linked-vectors")

    first = distinct.withColumnRenamed("vec_id", "first_id")
    members = rows.join(first, ["label", "embedding"]).join(linked, F.col("first_id") == F.col("linked_id"), "left")
    members = members.select(
        F.col("vec_id").alias("member_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    component = F.coalesce(members["component_id"], table["vec_id"])
    return table.join(members, table["vec_id"] == F.col("member_id"), "left").select(
        table["vec_id"],
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        table["vec_id"].eqNullSafe(component).alias("kept"),
    )


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all embedding vectors."""
    return near_vectors(read_source_table(spark, folder, "embeddings"))
