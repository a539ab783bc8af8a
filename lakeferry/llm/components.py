"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged


def _hook(directed: DataFrame, to_smaller: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node around it.

    ``directed`` has ``(node, near)``.  The smallest neighbours are written and read
    back, so that both sides are shuffled for the join and Spark can split a node with
    very many neighbours.
    """
    least = staged(directed.groupBy(F.col("node").alias("centre")).agg(F.min("near").alias("least")), "least")
    tied = directed.join(least, F.col("node") == F.col("centre"))
    if to_smaller:
        out = tied.select(F.explode(F.array("node", "near")).alias("a"), F.col("least").alias("b"))
    else:
        out = tied.where(F.col("near") > F.col("node")).select(
            F.col("near").alias("a"), F.least("node", "least").alias("b")
        )
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node that ``links`` ties to another one.

    ``links`` has integer columns ``a`` and ``b``; repeated, reversed and self
    links are harmless, links with a null end are ignored.  ``component`` is the
    smallest node reachable.  Each round writes its links to the shared folder;
    the number of rounds grows with the logarithm of the longest chain.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(ordered.distinct(), name)
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(seen) == mark or not seen[0]:
            break
        mark = tuple(seen)
        both = now.select(F.col("a").alias("node"), F.col("b").alias("near")).union(now.select("b", "a"))
        wide = _hook(both, to_smaller=False)
        now = staged(_hook(wide.select(F.col("a").alias("node"), F.col("b").alias("near")), to_smaller=True), name)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )


def stars(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` items over the index pairs given."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    return root
