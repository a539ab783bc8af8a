"""Token-id files: frequency-ranked ids in byte-aligned variable-length codes.

Texts become token ids, and ids become ranks: the most frequent id of the corpus is
0.  A rank takes one to four bytes.  Its length is kept apart from it, two bits for
each rank, in a row of control bytes.  So a reader gets all lengths of a document
with one table lookup by control byte, knows from their running sum where each code
begins, and decodes the whole document in a few numpy steps.

A dataset is a folder with two Parquet tables: ``ranks`` (the id of each rank) and
``codes``, one row per document in ascending ``doc_id`` order over its files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.llm.staging import staged
from lakeferry.session import run_dir
from lakeferry.sources.files import read_source_table

# Words whose ids one Python worker remembers before it starts afresh, and texts split at once.
MEMO_WORDS = 800_000
TEXTS_AT_ONCE = 100
# How byte-level vocabularies write a space.
SPACE = "\u0120"
# Unicode white space, and Latin letters with their accented forms.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
# The tokenizer never joins what stands on the two sides of a match's edge.
WORD = re.compile(f" ?[{LATIN}]++(?![^\\x00-\\x7f])| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")

# The lengths, 1 to 4, of the four codes that each control byte speaks of.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[Tokenizer, re.Pattern, np.ndarray, dict[str, bytes]]:
    """The tokenizer, a pattern of its added tokens, which ids begin with a space, and the words known so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
    return tokenizer, re.compile(f"({'|'.join(map(re.escape, added)) or '(?!)'})"), spaced, {}


def _words(text: str, added: re.Pattern) -> list[str]:
    """The words of a text, in which the names of added tokens are words of their own."""
    if not added.search(text):
        return WORD.findall(text)
    return [w for i, part in enumerate(added.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]


def _encode_words(words: set[str], tokenizer: Tokenizer, spaced: np.ndarray, kind: str) -> dict[str, bytes]:
    """The ids of each word; one call for nearly all, told apart by the space they begin with."""
    lines = [w for w in words if w[0] == " " and not w[-1].isspace()]
    ids = np.array(tokenizer.encode_batch_fast(["".join(lines)], add_special_tokens=False)[0].ids, kind)
    starts = np.flatnonzero(spaced[ids])
    if len(starts) != len(lines):  # words that mean something else side by side
        lines, starts = [], starts[:0]
    data, size = ids.tobytes(), ids.itemsize
    cuts = [*(starts * size).tolist(), len(data)]
    found = {w: data[a:b] for w, a, b in zip(lines, cuts, cuts[1:])}
    return found | _encode_lines(words.difference(found), tokenizer, kind)


def _encode_lines(words: set[str], tokenizer: Tokenizer, kind: str) -> dict[str, bytes]:
    """The ids of each word; one call for nearly all, told apart by the line feeds between them."""
    lines = [w for w in words if not w[-1].isspace()]
    feed = tokenizer.encode("\n", add_special_tokens=False).ids[0]
    ids = np.array(tokenizer.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0].ids, kind)
    ends = np.append(np.flatnonzero(ids == feed), len(ids))
    data, size = ids.tobytes(), ids.itemsize
    found = {w: data[a:b] for w, a, b in zip(lines, np.append(0, (ends[:-1] + 1) * size).tolist(), (ends * size).tolist())}
    for word in words.difference(lines):
        found[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, kind).tobytes()
    return found


def encode_texts(texts: list[str | None], path: str, end_id: int) -> list[np.ndarray]:
    """The ids of whole texts, each with ``end_id`` after it, two bytes each if that is enough.

    Every distinct word goes through the tokenizer once; a text's ids are those of
    its words in a row.  The name of an added token in a text stands for that token.
    """
    tokenizer, added, spaced, memo = _loaded(path)
    kind = "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
    end = np.array([end_id], kind).tobytes()
    out = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        split = [_words(t, added) if t else [] for t in texts[start : start + TEXTS_AT_ONCE]]
        if len(memo) >= MEMO_WORDS:
            memo.clear()
        if new := set().union(*split).difference(memo):
            memo.update(_encode_words(new, tokenizer, spaced, kind))
        out += [np.frombuffer(b"".join([*map(memo.__getitem__, words), end]), kind) for words in split]
    return out


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and code bytes of a row of ranks."""
    ranks = ranks.astype("<u4")
    length = 1 + (ranks > MASKS[1]).astype(np.uint8) + (ranks > MASKS[2]) + (ranks > MASKS[3])
    codes = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    marks = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    marks[: len(ranks)] = length - 1
    return (marks.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), codes.tobytes()


def unpack(control: bytes, codes: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` turned into these bytes."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(length) - length
    padded = np.frombuffer(codes + b"\0\0\0", np.uint8).astype(np.uint32)
    four = padded[start] | padded[start + 1] << 8 | padded[start + 2] << 16 | padded[start + 3] << 24
    return four & MASKS[length]


def _id_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for width, ids in zip(batch["width"], batch["ids"]):
            found = np.bincount(np.frombuffer(ids, f"<u{width}"))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"id": seen, "n": total[seen]})


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int) -> None:
    """Encode all texts of ``docs`` and write them as a new dataset at ``path``.

    ``tokenizer_file`` must be readable under the same path on every executor.  Null
    and empty texts consist of ``end_id`` alone.  Rows with equal ``doc_id`` stand next
    to each other, rows without one come first.
    """
    spark = docs.sparkSession

    @F.pandas_udf("width int, ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        ids = encode_texts(list(texts), tokenizer_file, end_id)
        return pd.DataFrame({"width": [x.itemsize for x in ids], "ids": [x.tobytes() for x in ids]})

    encoded = staged(docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*"), "token-ids")
    counts = encoded.drop("doc_id").mapInPandas(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # As many rows as the vocabulary has ids at most.
    by_rank = [r.id for r in counts.orderBy(F.desc("n"), "id").select("id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(x, f"<u{width}") for width, x in zip(batch["width"], batch["ids"])]
            packed = [pack(rank_of[x]) for x in ids]
            n = np.array([len(x) for x in ids], np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "segment": segment,
                    "offset": offset + np.cumsum(n) - n,
                    "n_tokens": n,
                    "control": [c for c, _ in packed],
                    "codes": [c for _, c in packed],
                }
            )
            offset += int(n.sum())

    layout = "doc_id long, segment int, offset long, n_tokens long, control binary, codes binary"
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(code, layout).write.option("compression", "zstd").parquet(f"{path}/codes")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document in a dataset.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian
    unsigned 32-bit integers, ``ids_crc32`` is their checksum.
    """
    by_rank = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    @F.pandas_udf("crc long, ids binary")
    def decode(control: pd.Series, codes: pd.Series, n: pd.Series) -> pd.DataFrame:
        ids = [by_rank[unpack(*row)].tobytes() for row in zip(control, codes, n)]
        return pd.DataFrame({"crc": [zlib.crc32(x) for x in ids], "ids": ids})

    rows = spark.read.parquet(f"{path}/codes")
    # One row per file part: a running sum over them places every document.
    parts = rows.groupBy(F.col("segment").alias("part")).agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = rows.select("doc_id", "segment", "offset", "n_tokens", decode("control", "codes", "n_tokens").alias("d"))
    return found.join(F.broadcast(starts), F.col("segment") == F.col("part")).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", F.col("d.crc").alias("ids_crc32"), "d.ids"
    )


def run_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to files and report each document as read back from them."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "tokens")
    write_tokens(read_source_table(spark, folder, "documents"), path, tokenizer_file, end_id=2)
    return read_tokens(spark, path).drop("ids")
