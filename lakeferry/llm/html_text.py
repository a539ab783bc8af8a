"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads them in order, each
as a vector of its tag path and of its hashed words, and says for every block whether
it belongs to the article or to what surrounds it: menus, notices, adverts, comments.
So a block is judged by the whole page around it, not by its own markup alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import lstm
from lakeferry.llm.html_blocks import Block, blocks, features
from lakeferry.llm.practice_pages import PageWriter
from lakeferry.llm.sampling import seeded_sample
from lakeferry.sources.files import read_source_table

# Pages labelled side by side; blocks of a page after which it is labelled on its own.
PAGES_AT_ONCE = 128
LONG_PAGE = 2_000


def train_labeller(words: list[str], *, n_pages: int = 3_000, seed: int = 0, epochs: int = 14) -> lstm.Weights:
    """Fit the labeller on made-up pages filled with ``words``."""
    writer = PageWriter(words, seed)
    rows, labels = [], []
    for _ in range(n_pages):
        html, main = writer.write()
        page, wanted = blocks(html), {" ".join(t.split()) for t in main}
        if page:
            rows.append(features(page))
            labels.append(np.array([b.text in wanted for b in page]))
    return lstm.fit(rows, labels, epochs=epochs, seed=seed)


def main_texts(pages: list[str | None], weights: lstm.Weights) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    parsed = [blocks(html) for html in pages]
    order = sorted((i for i, p in enumerate(parsed) if p), key=lambda i: len(parsed[i]))
    out = [""] * len(pages)
    start = 0
    while start < len(order):
        size = PAGES_AT_ONCE if len(parsed[order[min(start + PAGES_AT_ONCE, len(order)) - 1]]) <= LONG_PAGE else 1
        group = order[start : start + size]
        found = lstm.scores([features(parsed[i]) for i in group], weights)
        for i, chance in zip(group, found):
            out[i] = "\n".join(_kept(parsed[i], chance))
        start += size
    return out


def _kept(page: list[Block], chance: np.ndarray) -> Iterator[str]:
    return (block.text for block, p in zip(page, chance) if p >= 0.5)


def extract_text(pages: DataFrame, weights: lstm.Weights) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page.

    White space within a block is one space, character references are decoded, blocks
    keep their order.  ``text`` is empty for null and empty pages and for pages without
    main text.  Repeated rows each get their row; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for start in range(0, large.num_rows, 4 * PAGES_AT_ONCE):
                batch = large.slice(start, 4 * PAGES_AT_ONCE)
                texts = main_texts(batch["html"].to_pylist(), weights)
                columns = {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict(columns | {"n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def sample_words(pages: DataFrame, n_pages: int = 200, max_chars: int = 50_000, seed: int = 0) -> list[str]:
    """Words of up to ``n_pages`` pages, first in a seeded hash order, to fill made-up pages with."""
    sample = seeded_sample(pages.where(F.length("html") <= max_chars), "page_id", n_pages, seed)
    return [w for r in sample.select("html").collect() for b in blocks(r.html) for w in b.text.split()]


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_source_table(spark, folder, "pages")
    return extract_text(pages, train_labeller(sample_words(pages)))
