"""Token counts of texts without building their token ids.

A byte-pair tokenizer joins two neighbouring symbols of a word at a time, the pair
learned first going first.  Here the symbols of many words stand in one array.  In each
round every word joins its lowest-ranked pair, wherever it occurs, and words without a
pair left drop out.  A word's token count is the number of its symbols that survive.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.sources.files import read_source_table

# Words whose counts one Python worker remembers before it starts afresh.
MEMO_WORDS = 800_000
# Texts looked at together, and new words handed to the tokenizer's own splitter at once.
TEXTS_AT_ONCE = 100
WORDS_AT_ONCE = 100
NEVER = np.iinfo(np.int32).max
# Control characters that Python takes for white space and tokenizers don't.
NOT_BLANK = re.compile("[\x1c-\x1f]")
WORD = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")


class MergeRanks:
    """The merges of a byte-pair tokenizer file, as arrays.

    The tokenizer must drop white space and end words with a suffix or nothing.  No pair
    may be ranked before the merge that makes one of its halves; then joining all
    occurrences of a word's lowest pair at once gives what joining them in turn does.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or model["dropout"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError("only plain byte-pair models can be counted")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens must stand for exactly their own text")
        if [w for w, _ in self.split(self.normalize("a \n b"))] != ["a", "b"]:
            raise ValueError("the tokenizer must drop white space between words")
        self.added = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added_text = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")

        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array([vocabulary[p] for p in column]) for column in zip(*((a, b, a + b) for a, b in merges)))
        self.size = max(vocabulary.values()) + 1
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("a merge is ranked before the one that makes its parts")
        pairs = left * self.size + right
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks, self.made = pairs[order], order.astype(np.int32), made

        # The symbol of each letter, within a word and at its end, and the letters that some token holds side by side.
        letters = [t for t in vocabulary if len(t) == 1]
        top = max(map(ord, letters)) + 1
        self.inner, self.final = np.full(top, -1), np.full(top, -1)
        for letter in letters:
            self.inner[ord(letter)], self.final[ord(letter)] = vocabulary[letter], vocabulary[letter + suffix]
        self.touch = np.zeros((top, top), bool)
        for token in vocabulary:
            codes = list(map(ord, token.removesuffix(suffix) if suffix else token))
            self.touch[codes[:-1], codes[1:]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, ``NEVER`` where they don't join."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def surviving(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each word once nothing joins any more."""
        count = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(count) - 1
        symbols, word = self.inner[letters], np.repeat(np.arange(len(words)), count)
        symbols[ends] = self.final[letters[ends]]
        # Letters that no token holds side by side can't come together, so long words fall into short runs.
        apart = np.append(~self.touch[letters[:-1], letters[1:]], True)
        apart[ends] = True
        ranks = np.where(apart, NEVER, np.append(self.ranks(symbols[:-1], symbols[1:]), NEVER))
        size = np.diff(np.flatnonzero(apart), prepend=-1)
        while True:
            lowest = np.minimum.reduceat(ranks, np.cumsum(size) - size)
            going = lowest < NEVER
            keep = np.repeat(going, size)
            symbols, word, ranks, size, lowest = symbols[keep], word[keep], ranks[keep], size[going], lowest[going]
            if not len(size):
                return count
            run = np.repeat(np.arange(len(size)), size)
            at = np.flatnonzero(ranks == lowest[run])
            # Where a symbol repeats, its pairs overlap: the first counts, the next doesn't, and so on.
            step = np.arange(len(at))
            at = at[(step - np.maximum.accumulate(np.where(np.diff(at, prepend=-9) == 1, 0, step))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            np.subtract.at(count, word[at], 1)
            size = size - np.bincount(run[at], minlength=len(size))
            symbols, word, ranks = (np.delete(x, at + 1) for x in (symbols, word, ranks))
            at -= np.arange(len(at))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(size) - 1] = True
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                ranks[left] = np.where(last[left], NEVER, self.ranks(symbols[left], symbols[right]))

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each of some runs of text without white space."""
        parts, owners = [], []
        for start in range(0, len(words), WORDS_AT_ONCE):
            line = self.normalize("\n".join(words[start : start + WORDS_AT_ONCE]))
            blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == ord(" "))
            found = self.split(line)
            parts += [part for part, _ in found]
            owners.append(start + np.searchsorted(blanks, np.array([place for _, (place, _) in found], np.int64)))
        if not parts:
            return [0] * len(words)
        return np.bincount(np.concatenate(owners), self.surviving(parts), len(words)).astype(int).tolist()


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[MergeRanks, dict[str, int]]:
    return MergeRanks(path), {}


def count_texts(texts: list[str | None], path: str) -> list[int]:
    """Tokens of each whole text; an added token's own text counts as that one token."""
    merges, memo = _loaded(path)
    counts = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        split = []
        for text in texts[start : start + TEXTS_AT_ONCE]:
            text, added = text or "", 0
            if any(name in text for name in merges.added):
                text, added = merges.added_text.subn(" ", text)
            split.append((added, WORD.findall(text) if NOT_BLANK.search(text) else text.split()))
        if len(memo) >= MEMO_WORDS:
            memo.clear()
        if new := [w for w in set().union(*(words for _, words in split)) if w not in memo]:
            memo.update(zip(new, merges.count_words(new)))
        counts += [added + sum(map(memo.__getitem__, words)) for added, words in split]
    return counts


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """The number of tokens in a text column, 0 for null and empty texts.

    ``tokenizer_file`` must be readable under the same path on every executor.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_texts(list(texts), tokenizer_file), dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, *, limit: int) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``over_limit`` marks texts of more than ``limit`` tokens.  Null texts count as empty
    ones; repeated rows and rows without an id are kept, other columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How long every document is for a model that takes 2,048 tokens at once."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_token_counts(read_source_table(spark, folder, "documents"), tokenizer_file, limit=2048)
