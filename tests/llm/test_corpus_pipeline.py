import os

import corpus_pipeline


def test_stages_keep_columns_and_feed_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    poor, lines, near = counts[1:4]
    assert counts[0] > poor == lines > near > 0


def test_run_returns_ids(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.count() > 0 and rows.where("n_tokens != size(ids)").count() == 0
