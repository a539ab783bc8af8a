import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from lakeferry.llm import resampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target, percent, min_words, seed):
    """Score one document after another and sort them all."""
    here, there = Counter(), Counter()
    for _, text in docs:
        here.update(features(text)[1])
    for text in target:
        there.update(features(text)[1])
    s_all, t_all = here.total() + 10000, there.total() + 10000
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((there[b] + 1) * s_all / ((here[b] + 1) * t_all))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, n_words >= min_words])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def made_up_texts(n, seed):
    draw = random.Random(seed)
    words = ["river", "Stone", "été", "42", "don't", "日本", "x-y", "The", "of", "late\x1fr", "　wide", "_"]
    return [" ".join(draw.choices(words, k=draw.randrange(12))) for _ in range(n)]


def test_draw_equals_a_brute_force_one(spark):
    docs = list(enumerate([*made_up_texts(400, 1), None, "", "Same words " * 3000, *["copy of one text"] * 50]))
    target = [*made_up_texts(20, 2), None]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("other"))
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted, percent=30, min_words=4, seed=3)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, target, 30, 4, 3)


def test_key_at_any_place(spark):
    draw = random.Random(5)
    keys = [(draw.randrange(6), draw.randrange(40)) for _ in range(60)]
    table = spark.createDataFrame(keys, "score long, id long").repartition(4)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [resampling.key_at(table, place) for place in (1, 2, 17, 30, 59, 60)] == [ordered[p - 1] for p in (1, 2, 17, 30, 59, 60)]


def test_repeated_rows_and_missing_ids_take_no_extra_places(spark):
    rows = [(7, "one two three")] * 9 + [(None, "one two")] * 3
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"), percent=50, min_words=1)
    ranks = sorted(r.rank for r in found.collect() if r.rank is not None)
    assert found.count() == 12 and ranks == [1, 2, 3, 4, 5, 6]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0


def test_draw_from_a_folder_resembles_its_benchmark(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(map(tuple, resampling.run_resampling(spark, folder).collect())) == brute_force(docs, target, 25, 20, 7)
