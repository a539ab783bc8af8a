from lakeferry.llm.sampling import seeded_sample


def test_sample_size_and_seed(spark):
    rows = spark.range(50_000)
    pick = lambda seed: sorted(r.id for r in seeded_sample(rows, "id", 300, seed).collect())
    first = pick(1)
    assert len(first) == 300 and first == pick(1) != pick(2)
    assert 20_000 < sum(first) / 300 < 30_000
    assert seeded_sample(spark.range(5), "id", 300, 1).count() == 5
    assert seeded_sample(spark.range(0), "id", 300, 1).count() == 0
