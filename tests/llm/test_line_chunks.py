import os
from random import Random

from pyspark.sql import functions as F

from lakeferry.llm import line_chunks


def test_lines_join_to_the_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, "\n\n \n\n\n \n\n"), (-2, "\n \n\n\n\n \n"), (-3, ""), (-4, None), (-5, "\n " * 20_000)], docs.schema)
    docs = docs.union(odd)
    joined = line_chunks.with_lines(docs, ("doc_id", "text")).where("not (array_join(lines, '\n') <=> text)")
    assert joined.count() == 0


def test_shifted_passage_goes_and_first_one_stays(documents):
    passage = [f"line {i} of a shared passage" for i in range(40)]
    first = "\n".join(["own start", *passage, "own end"])
    second = "\n".join(["x", "y", "z", *passage, "tail"])
    clean = "\n".join(f"a clean line {i}" for i in range(30))
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_lines(documents([(1, first), (2, second), (3, clean)])).collect()}
    assert rows[1].text == first and rows[3].text == clean
    left = rows[2].text.split("\n")
    assert left[:3] == ["x", "y", "z"] and left[-1] == "tail"
    assert len(left) < 4 + 20 and set(left) <= set(second.split("\n"))
    assert rows[2].n_chars == len(rows[2].text)


def test_short_passages_go_up_to_their_edges(documents):
    rows, expected = [], {}
    for n in range(2, 7):
        passage = [f"line {i} of passage {n}" for i in range(n)]
        rows += [(n, "\n".join([f"start {n}", *passage, f"end {n}"])), (n + 10, "\n".join([f"a {n}", f"b {n}", *passage, f"c {n}"]))]
        expected |= {n: rows[-2][1], n + 10: f"a {n}\nb {n}\nc {n}"}
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(documents(rows)).collect()} == expected


def test_blank_and_single_lines(documents):
    texts = ["a\n\nb\n \nc", "x\n\na\nb", "a\n\ny\n\nc\n", "\n\na", "\n\na", "r\nr\nr\nr\nend", "r\nr\nother"]
    left = ["a\n\nb\n \nc", "x\n", "a\n\ny\n\nc\n", "\n\na", "\n\na", "r\nr\nend", "other"]
    out = line_chunks.drop_repeated_lines(documents(list(enumerate(texts)))).collect()
    assert [r.text for r in sorted(out, key=lambda r: r.doc_id)] == left


def without_repeats(texts):
    """The texts by id, without lines next to each other that stood together earlier, found one pair at a time."""
    seen, left = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            first = seen.setdefault(pair, (doc_id, i))
            if first != (doc_id, i):
                gone |= {i + 1} if first == (doc_id, i - 1) else {i, i + 1}
        left[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return left


def test_equals_a_search_pair_by_pair(documents):
    random = Random(5)
    passages = [[f"line {i} of passage {n}" for i in range(random.randint(2, 12))] for n in range(30)]
    texts = {}
    for doc_id in range(300):
        parts = [random.choice(passages) if random.random() < 0.4 else [f"w {random.randint(0, 400)}"] for _ in range(8)]
        texts[doc_id] = "\n".join(line for part in parts for line in part)
    texts |= {300 + i: texts[i] for i in range(40)}
    chunks = line_chunks.line_chunks(line_chunks.with_lines(documents(list(texts.items()))))
    assert 2 < chunks.selectExpr("avg(size(split(chunk, '\\n')))").first()[0] < 6
    out = line_chunks.drop_repeated_lines(documents(list(texts.items())))
    assert {r.doc_id: r.text for r in out.collect()} == without_repeats(texts)


def test_odd_rows(documents):
    text = "\n".join(f"row {i}" for i in range(20))
    docs = documents([(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "one line"), (6, "one line")])
    docs = docs.withColumn("row", F.lit("r")).withColumn("lines", F.lit("c")).withColumn("new_text", F.lit("n"))
    out = line_chunks.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    texts = sorted(((r.doc_id or 0, r.text) for r in out.collect()), key=str)
    kept = dict(texts)
    assert len(texts) == 8 and [t for i, t in texts if i == 1] == [text, text]
    assert len(kept[2]) < len(text) and kept[0] == text
    assert (kept[3], kept[4], kept[5], kept[6]) == (None, "", "one line", "one line")
    assert line_chunks.drop_repeated_lines(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(documents):
    plan = line_chunks.drop_repeated_lines(documents([(1, "a\nb")]))._jdf.queryExecution().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Arrow" not in plan
