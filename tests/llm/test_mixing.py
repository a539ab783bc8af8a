import collections

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import mixing


def brute_budgets(leaves, weights, total, max_epochs):
    """Hand a budget down level by level, dealing out what full children leave until nothing moves."""
    out = {}

    def has_weight(leaf):
        return all(weights.get(leaf[:n], 1.0) > 0 for n in range(1, len(leaf) + 1))

    def capacity(path):
        return sum(t for leaf, t in leaves.items() if leaf[: len(path)] == path and has_weight(leaf)) * max_epochs

    def down(path, budget):
        if len(path) == len(next(iter(leaves))):
            out[path] = budget
            return
        children = sorted({leaf[: len(path) + 1] for leaf in leaves if leaf[: len(path)] == path and has_weight(leaf)})
        grant = dict.fromkeys(children, 0.0)
        left = budget
        while left > 1e-9:
            hungry = [c for c in children if capacity(c) - grant[c] > 1e-9 and weights.get(c, 1.0) > 0]
            if not hungry:
                break
            whole, step = sum(weights.get(c, 1.0) for c in hungry), left
            for c in hungry:
                more = min(capacity(c) - grant[c], step * weights.get(c, 1.0) / whole)
                grant[c] += more
                left -= more
        for c in children:
            if weights.get(c, 1.0) > 0:
                down(c, grant[c])

    down((), total)
    return out


@pytest.mark.parametrize("total", [0, 500, 2000, 100_000])
def test_budgets_match_repeated_sharing(spark, total):
    leaves = {("w", "en", "a"): 400, ("w", "en", "b"): 10, ("w", "de", "c"): 20, ("b", "en", "d"): 30, ("b", "fr", "e"): 5, ("z", "en", "f"): 99, ("w", "de", "g"): 5000}
    weights = {("w",): 3.0, ("z",): 0.0, ("w", "en"): 1.0, ("w", "de"): 4.0, ("w", "en", "b"): 9.0, ("w", "de", "g"): 0.0}
    rows = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "x string, y string, z string, tokens long")
    found = {(r.x, r.y, r.z): r.grant for r in mixing.leaf_budgets(rows, ["x", "y", "z"], weights, total, 2).collect()}
    assert found == pytest.approx(brute_budgets(leaves, weights, total, 2), abs=1e-6)


def test_leaves_meet_their_budgets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 7)
    docs = documents([(i, "w " * (1 + i % 5), "a" if i % 4 else "b") for i in range(400)])
    tree = {"source": F.col("source")}
    out = mixing.mix(docs, tree, {("b",): 2.0}, total=1200, max_epochs=10, seed=5)
    counts = collections.Counter(r.doc_id for r in out.collect())
    words = {"a": 0, "b": 0}
    for i, n in counts.items():
        words["a" if i % 4 else "b"] += n * (1 + i % 5)
    assert 0 <= 400 - words["a"] < 5 and 0 <= 800 - words["b"] < 5
    b = [counts[i] for i in range(0, 400, 4)]
    assert max(b) - min(b) <= 1  # whole passes before any document comes once more
    again = mixing.mix(docs, tree, {("b",): 2.0}, total=1200, max_epochs=10, seed=5)
    assert collections.Counter(r.doc_id for r in again.collect()) == counts
    other = mixing.mix(docs, tree, {("b",): 2.0}, total=1200, max_epochs=10, seed=6)
    assert collections.Counter(r.doc_id for r in other.collect()) != counts


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c d"), (5, "x " * 30_000, None, None)])
    docs = docs.withColumn("place", F.lit("p")).withColumn("passes", F.lit(0)).withColumn("row", F.lit(1))
    out = mixing.mix_forms(docs)
    assert out.columns == docs.columns and out.count() > 0
    assert mixing.mix_forms(docs.limit(0)).count() == 0
    assert "Python" not in out._jdf.queryExecution().toString()
