import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import quality


def labelled(documents, n=240):
    """Made-up texts: plain ones, ones with an insult, and shouted ones."""
    rng = np.random.default_rng(3)
    words = ["river", "stone", "walk", "green", "light", "house", "paper", "sound"]
    rows, grades = [], []
    for i in range(n):
        text = " ".join(rng.choice(words, 12))
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        elif i % 3 == 1:
            text += " nitwit"
        rows.append((i, text))
        grades.append((i, i % 3))
    return documents(rows), grades


def test_held_out_grades(spark, documents):
    docs, grades = labelled(documents)
    ratings = spark.createDataFrame(grades, "doc_id long, grade int")
    model = quality.train(docs, ratings.where("doc_id < 180"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = quality.grade(docs.where("doc_id >= 180"), model, min_grade=2).join(ratings, "doc_id").collect()
    assert len(rows) == 60
    assert all(r.kept == (r.grade == 2) for r in rows)
    assert all(abs(r.expected_grade - r.grade) < 0.5 for r in rows)


def test_odd_rows_and_columns(spark, documents):
    docs, grades = labelled(documents)
    model = quality.train(docs, spark.createDataFrame([*grades, (None, 1), (5, None), (6, 9)], "doc_id long, grade int"), 3)
    odd = documents([(1, None), (2, ""), (3, "stone " * 50_000), (3, "stone " * 50_000), (None, "river")]).withColumn("kept", F.lit("x"))
    graded = quality.grade(odd, model, min_grade=2)
    assert graded.count() == 5 and graded.columns == ["doc_id", "expected_grade", "tails", "kept"]
    assert quality.grade(odd.limit(0), model, min_grade=2).count() == 0
    assert quality.select_quality(odd, model, min_grade=2).columns == odd.columns


def test_no_ratings_give_even_odds(documents, spark):
    docs = documents([(1, "a b")])
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, grade int"), 3)
    assert quality.grade(docs, model, min_grade=2).first().expected_grade == pytest.approx(1.0)


def test_shipped_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = quality.graded_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    rows = quality.run_grades(spark, folder).join(labels, "doc_id").collect()
    good = [r for r in rows if r.grade == 2]
    assert sum(r.kept for r in good) >= 0.98 * len(good)
    assert sum(r.kept for r in rows if r.grade < 2) <= 0.1 * (len(rows) - len(good))
