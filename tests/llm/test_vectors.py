import numpy as np
import pytest

from lakeferry.llm import multi_index, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [NAN], [1.0] * 7 + [INF], [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    """Loose vectors, tight clusters, and many copies of one vector."""
    rng = np.random.default_rng(2)
    loose = rng.normal(size=(300, 8))
    tight = loose[rng.integers(0, 20, 200)] + 0.03 * rng.normal(size=(200, 8))
    return np.concatenate([loose, tight, np.repeat(loose[:1], 60, 0)]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, x.tolist(), i % 2, "x") for i, x in enumerate(vectors)]
    rows += [(1000 + i, x, 0, "x") for i, x in enumerate(ODD)]
    return spark.createDataFrame([*rows, (2000, vectors[0].tolist(), None, "x"), (None, vectors[0].tolist(), 0, "x"), rows[5]], SCHEMA)


@pytest.mark.parametrize("block", [1_000, 40])
def test_links_match_brute_force(table, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    found = vector_dedup.near_vectors(table, min_cosine=0.98).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    n = len(unit)
    near = (unit @ unit.T >= 0.98) & (np.arange(n)[:, None] % 2 == np.arange(n)[None, :] % 2)
    root = np.arange(n)
    while (new := np.where(near, root[None, :], n).min(1)).tolist() != root.tolist():
        root = new
    by_id = {r.vec_id: r for r in found}
    links = np.array([by_id[i].n_links for i in range(n)])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.99 * (near.sum() - n)
    assert np.mean([by_id[i].component_id == root[i] for i in range(n)]) > 0.99
    assert all(by_id[i].kept == (by_id[i].component_id == i) for i in range(n))
    assert len(found) == n + len(ODD) + 3
    assert all((by_id[i].n_links, by_id[i].component_id, by_id[i].kept) == (0, i, True) for i in [*range(1000, 1007), 2000, None])


def test_nearest_match_brute_force(table, vectors):
    rows = multi_index.nearest(table, table.where("vec_id % 10 = 0"), k=5, n_centroids=16, share=0.8).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = range(0, len(vectors), 10)
    assert sorted(found) == [*ids, 2000]
    hits = []
    for q in ids:
        assert [(-s, i) for i, s in found[q]] == sorted((-s, i) for i, s in found[q]) and len(found[q]) == 5
        assert all(i == 2000 or s == pytest.approx(scores[q, i], abs=1e-12) for i, s in found[q])
        fifth = np.sort(scores[q])[-5]
        hits += [s >= fifth - 1e-9 for _, s in found[q]]
    assert np.mean(hits) >= 0.9


def test_all_cells_give_the_exact_answer(spark, vectors):
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<float>")
    rows = multi_index.nearest(table, table.where("vec_id < 20"), k=70, n_centroids=8, share=1.0).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    for q in range(20):
        score = (exact[q] * exact).sum(1)
        order = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:70]
        assert [r.vec_id for r in rows if r.query_id == q] == order


def test_equal_vectors_of_any_length_are_linked_and_compared_once(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(vector_dedup, "_leaf_links", lambda rows, *args, real=vector_dedup._leaf_links: compared.append(rows.count()) or real(rows, *args))
    rows = [(i, [1.0, 2.0, 3.0], 0) for i in range(500)] + [(600, [1.0, 2.0, 3.01], 0), (700, [1.0, 2.0], 0), (701, [1.0, 2.0], 0), (702, [1.0, 2.0], 1)]
    found = {r[0]: tuple(r)[1:] for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert compared == [2, 2]
    assert found[0] == (500, 0, True) and found[499] == (500, 0, False) and found[600] == (500, 0, False)
    assert found[700] == (1, 700, True) and found[701] == (1, 700, False) and found[702] == (0, 702, True)


def test_one_huge_vector_leaves_the_others_in_order(spark, vectors):
    rows = [(i, x.tolist()) for i, x in enumerate(vectors.astype(float))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    huge = spark.createDataFrame([*rows, (9999, [1e20] * 8)], "vec_id long, embedding array<double>")
    before, after = (
        [r.vec_id for r in multi_index.nearest(t, table.where("vec_id = 20"), k=30, n_centroids=8, share=1.0).orderBy("rank").collect()] for t in (table, huge)
    )
    assert [i for i in after if i != 9999][:29] == before[:29]


def test_empty_tables(table):
    none = table.limit(0)
    assert vector_dedup.near_vectors(none).count() == 0
    assert multi_index.nearest(none, none).count() == 0
    assert multi_index.nearest(table, none).count() == 0
    assert multi_index.nearest(table.where("vec_id = 3"), table.where("vec_id = 3")).count() == 0


def test_cells_come_nearest_first():
    rng = np.random.default_rng(0)
    left, right, counts = rng.random(6), rng.random(5), rng.integers(0, 4, 30)
    met = multi_index.walk_cells(left, right, counts, 25)
    sums = (left[:, None] + right[None, :]).ravel()
    order = [c for c in np.argsort(sums) if counts[c]]
    assert met.tolist() == order[: len(met)]
    assert counts[met].sum() >= 25 > counts[met[:-1]].sum()
