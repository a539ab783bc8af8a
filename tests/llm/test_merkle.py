import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The root over some digests, and the siblings of each on its way up."""
    level, at, proofs = digests, list(range(len(digests))), [[] for _ in digests]
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for place, proof in zip(at, proofs):
            run = runs[place // 8]
            proof.append((run[: place % 8], run[place % 8 + 1 :]))
        level, at = [digest(*run) for run in runs], [place // 8 for place in at]
    return level[0], proofs


def brute_force(rows, received):
    """The whole tree in memory; rows are (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs]
    lower = [tree([leaf(r) for r in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in lower])
    out = []
    for group, (subroot, proofs), above in zip(groups, lower, upper):
        for row, proof in zip(group, proofs):
            siblings = [x for left, right in proof + above for x in left + right]
            folded = leaf((*row[:4], received(row)))
            for left, right in proof + above:
                folded = digest(*left, folded, *right)
            out.append((row[0], leaf(row), subroot, root, digest(*siblings), folded, folded == root))
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)


def checked(docs):
    docs = docs.withColumns({"got": F.upper("text"), "tree": F.lit("other"), "size": F.lit(1)})
    found = merkle.check_rows(docs, FIELDS, {"text": "got"}, "lang", "doc_id")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("block", [8, 64, merkle.LEAVES_AT_ONCE])
def test_proofs_equal_those_of_a_tree_in_memory(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "LEAVES_AT_ONCE", block)
    draw = random.Random(1)
    langs = ["en"] * 20 + ["de", "été", None, "", *(f"x{i}" for i in range(9))]
    texts = ["A", "b", None, "", "ÀB", "UP " * 9000]
    rows = [(i, draw.choice(["s", None]), draw.choice(langs), draw.choice([3, None]), draw.choice(texts)) for i in range(600)]
    rows += [(None, None, None, None, None), (5, "s", "en", 1, "A"), (5, "s", "en", 1, "A"), (9999, "s", "alone", 1, "a")]
    assert checked(table(spark, rows)) == brute_force(rows, lambda r: None if r[4] is None else r[4].upper())


@pytest.mark.parametrize("n", [0, 1, 8, 9, 65])
def test_small_tables(spark, n):
    rows = [(i, "s", "en", 1, "t" if i % 2 else "T") for i in range(n)]
    assert checked(table(spark, rows)) == (brute_force(rows, lambda r: r[4].upper()) if n else [])


def test_some_leaves_can_be_proved_alone(spark):
    rows = table(spark, [(i, "s", "en" if i % 3 else "de", 1, "t") for i in range(300)])
    manifest = merkle.build_manifest(rows.select("doc_id", "lang", merkle.row_digest(FIELDS).alias("leaf")), "lang", ["doc_id"])
    some = merkle.prove(manifest, manifest.leaves.where(F.col("doc_id").isin(3, 4, 170, 299)))
    assert [r.verified for r in some.collect()] == [True] * 4


def test_missing_nodes_are_the_fewest():
    found = {level: places.tolist() for level, places in merkle.missing_nodes(np.array([0, 1, 70]), 75)}
    assert found == {0: [2, 3, 4, 5, 6, 7, 64, 65, 66, 67, 68, 69, 71], 1: [1, 2, 3, 4, 5, 6, 7, 9], 2: []}
    assert all(not len(places) for _, places in merkle.missing_nodes(np.arange(75), 75))
