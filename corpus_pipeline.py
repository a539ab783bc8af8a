"""Turn raw documents into token ids for training, stage by stage.

Poor and abusive documents go, then passages that documents repeat, then
near-duplicates; what is left is mixed to target weights and segmented.  Each stage
takes all that the one before it kept, and its result is written to the shared
folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm import line_chunks, mixing, quality, simhash, subwords
from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model fitted on the labelled ones finds poor or abusive.

    Without any labels there is nothing to judge by, and all documents stay.
    """
    labels = quality.graded_labels(read_source_table(spark, folder, "labels"))
    if labels.isEmpty():
        return docs
    return quality.select_quality(docs, quality.train(docs, labels, quality.GRADES), min_grade=quality.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of several lines out of texts that repeat them."""
    return line_chunks.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that forms, languages and sources have their weights."""
    return mixing.mix_forms(docs)


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every document into subword ids."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.segment_documents(docs, model_file)


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Put the documents of ``folder`` through all stages."""
    docs = read_source_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
