"""A Merkle tree over a dataset, and proofs that rows belong to it.

Every row is a leaf.  Up to eight neighbouring digests are hashed into one, level by
level: first within each group of rows, then over the groups, up to a single root.  Who
knows the root can check any row with the siblings on its way up.

Proofs for many leaves share most of these siblings.  So each task looks at all its
leaves together, works out which nodes it can't derive from them, fetches just those in
one join, and derives the rest.  The proof of every single leaf is then read off locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.numbering import numbered_within
from lakeferry.llm.staging import staged

FANOUT = 8
# Neighbouring leaves of a group that one task proves together.
LEAVES_AT_ONCE = FANOUT**4
# Number of the tree whose leaves are the roots of the groups' trees.
TOP_TREE = -1


class Manifest(NamedTuple):
    """The tree over a table.

    ``leaves`` are the table's rows with their ``tree``, ``place`` in it and its ``size``;
    ``nodes`` has ``(tree, level, place, digest)`` of every node, leaves included;
    ``trees`` is the number of groups and ``root`` the digest over all, None without rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of a row: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All nodes above ``(tree, size, place, digest)``, one table per level with ``leaves`` first, and the roots."""
    levels, columns = [leaves], ["tree", "size", "place", "digest"]
    width = leaves.agg(F.max("size")).first()[0] or 0
    while width > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        parents = (
            levels[-1]
            .where(F.col("size") > 1)
            .groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.sha2(F.concat_ws("", F.transform(run, lambda node: node.digest)), 256).alias("digest"))
        )
        levels.append(staged(parents.select(*columns), "tree-level"))
        width = -(-width // FANOUT)
    return levels, reduce(DataFrame.union, (level.where(F.col("size") == 1) for level in levels))


def build_manifest(rows: DataFrame, group: str, order: Sequence[str]) -> Manifest:
    """The tree over ``rows``, whose digests are in ``leaf``.

    Each value of ``group``, null included, has a tree of its own, with leaves in the given
    ``order`` and ties by digest.  A group of one row has that row's digest as its root.
    """
    leaves = staged(numbered_within(rows, group, [*order, "leaf"]).withColumnRenamed("group_no", "tree"), "leaves")
    low, roots = _levels(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")))
    trees = (leaves.agg(F.max("tree")).first()[0] + 1) if leaves.head(1) else 0
    tops = roots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    high, root = _levels(staged(tops, "group-roots"))
    nodes = [
        level.select("tree", F.lit(i).cast("long").alias("level"), "place", "digest") for levels in (low, high) for i, level in enumerate(levels)
    ]
    found = root.first()
    return Manifest(leaves, reduce(DataFrame.union, nodes), trees, found.digest if found else None)


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the places of the fewest nodes that with the leaves at ``places`` give the root of a tree of ``size`` leaves."""
    known, level = np.unique(places), 0
    while size > 1:
        parents = np.unique(known // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(children[children < size], known)
        known, size, level = parents, -(-size // FANOUT), level + 1


def _digest(texts: Sequence[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


class _Branch:
    """The part of a tree above some of its leaves, derived from them and the fetched nodes."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]):
        self.runs: list[dict[int, list[str]]] = []  # per level, the digests hashed into each parent
        while size > 1:
            level = len(self.runs)
            runs = {
                parent: [leaves[p] if p in leaves else fetched[level, p] for p in range(parent * FANOUT, min((parent + 1) * FANOUT, size))]
                for parent in {p // FANOUT for p in leaves}
            }
            self.runs.append(runs)
            leaves, size = {parent: _digest(run) for parent, run in runs.items()}, -(-size // FANOUT)
        self.root = leaves[0]

    def way_up(self, place: int) -> Iterator[tuple[list[str], list[str]]]:
        """The siblings of a leaf to its left and right, then those of its parent, and so on."""
        for runs in self.runs:
            run, at = runs[place // FANOUT], place % FANOUT
            yield run[:at], run[at + 1 :]
            place //= FANOUT


def fold(digest: str, way_up: Sequence[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf's digest gives with the siblings on its way up."""
    for left, right in way_up:
        digest = _digest([*left, digest, *right])
    return digest


def prove(manifest: Manifest, leaves: DataFrame, received: str = "leaf") -> DataFrame:
    """``leaves``, any rows of the manifest's, checked against its root.

    ``received`` names a column with the digest of each row as somebody else holds it.
    Added are ``subroot`` and ``root``, ``proof_sha256`` (the digest of all siblings on
    the row's way up), ``folded_root`` (what ``received`` gives with them) and
    ``verified``, whether that is the root.
    """
    trees, root = manifest.trees, manifest.root
    block = F.floor(F.col("place") / LEAVES_AT_ONCE).alias("block")
    blocks = leaves.select("*", block)

    def missing(part: pd.DataFrame) -> pd.DataFrame:
        tree, size = int(part["tree"].iloc[0]), int(part["size"].iloc[0])
        wanted = [(tree, *found) for found in missing_nodes(part["place"].to_numpy(), size)]
        wanted += [(TOP_TREE, *found) for found in missing_nodes(np.array([tree]), trees)]
        rows = [(tree, part["block"].iloc[0], of, level, p) for of, level, places in wanted for p in places]
        return pd.DataFrame(rows, columns=["tree", "block", "of", "level", "place"], dtype="int64")

    wanted = blocks.select("tree", "block", "size", "place").groupBy("tree", "block").applyInPandas(missing, "tree long, block long, of long, level long, place long")
    node = manifest.nodes.withColumnRenamed("tree", "of")
    fetched = wanted.join(node, ["of", "level", "place"])

    def expand(part: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        tree = int(part["tree"].iloc[0])
        low, high = {}, {}
        for of, level, place, digest in nodes[["of", "level", "place", "digest"]].itertuples(index=False):
            (high if of == TOP_TREE else low)[level, place] = digest
        branch = _Branch(dict(zip(part["place"], part["leaf"])), int(part["size"].iloc[0]), low)
        above = list(_Branch({tree: branch.root}, trees, high).way_up(tree))
        proofs, folded = [], []
        for place, digest in zip(part["place"], part[received]):
            way_up = [*branch.way_up(place), *above]
            proofs.append(_digest([sibling for sides in way_up for side in sides for sibling in side]))
            folded.append(fold(digest, way_up))
        part = part.drop(columns="block")
        return part.assign(subroot=branch.root, root=root, proof_sha256=proofs, folded_root=folded, verified=np.array(folded) == root)

    added = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields)
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(expand, f"{schema}, {added}")


def check_rows(rows: DataFrame, fields: Sequence[str], received: dict[str, str], group: str, order: str) -> DataFrame:
    """Every row's place in the dataset's tree, and whether its received copy still belongs there.

    A leaf is the digest of a row's ``fields``.  ``received`` names, for some of them, the
    column that holds the value received; the other fields arrived unchanged.  Returned are
    ``order``, ``leaf`` and the columns that ``prove`` adds.  Nulls differ from empty
    texts; repeated rows are leaves of their own; other columns are ignored.
    """
    digests = rows.select(
        F.col(group).alias("group"),
        order,
        row_digest(fields).alias("leaf"),
        row_digest([received.get(f, f) for f in fields]).alias("received"),
    )
    # Sorting looks at its input twice, and the texts should be hashed once.
    manifest = build_manifest(staged(digests, "digests"), "group", [order])
    return prove(manifest, manifest.leaves.drop("group"), "received").drop("tree", "place", "size", "received")
