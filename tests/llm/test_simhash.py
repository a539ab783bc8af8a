import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeferry.llm import simhash
from lakeferry.llm.components import connected_components


def smallest_reachable(n, linked):
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def plain_fingerprint(text, k=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join("\n" if c in " \t\n\r\x0b\x0c" else c for c in lower).split("\n") if w]
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", None, "one", "A b", "É a b\x1fc  D\n\te f g", "x y z " * 700, "a b c d"])
def test_fingerprint_matches_its_definition(text, monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 64)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_unit", [50_000, 20])
def test_links_connect_what_brute_force_connects(spark, max_unit):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (120, 3)).astype(np.uint64)
    near = base[rng.integers(0, 12, 120)] ^ flips[:, 0] ^ flips[:, 1] ^ np.where(rng.random(120) < 0.5, flips[:, 2], 0).astype(np.uint64)
    values = np.unique(np.concatenate([base, near]))
    expected = smallest_reachable(len(values), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 2)
    prints = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "bits long, doc_id long")
    groups = connected_components(simhash.near_links(prints, 2, max_unit=max_unit)).collect()
    found = {r.node: r.component for r in groups}
    assert [found.get(i, i) for i in range(len(values))] == expected


def test_documents_of_a_folder(spark):
    rows = simhash.run_near_duplicates(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    by_id = {r.doc_id: r for r in rows}
    ids = sorted(by_id)
    values = np.array([int(by_id[i].fingerprint, 16) for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    root = np.arange(len(ids))
    while (new := np.where(near, root[None, :], len(ids)).min(1)).tolist() != root.tolist():
        root = new
    assert [by_id[i].component_id for i in ids] == [ids[r] for r in root]


def test_odd_rows(spark, documents):
    text = "the quick brown fox jumps over the lazy dog"
    docs = documents([(5, text), (3, text), (3, text), (None, text), (None, "else"), (7, None), (8, ""), (9, "another one entirely")])
    docs = docs.withColumn("component_id", F.lit("x")).withColumn("bits", F.lit(1))
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (None, None), (7, 7), (8, 7), (9, 9)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 3, 7, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
