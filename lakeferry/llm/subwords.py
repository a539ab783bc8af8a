"""Subword segmentations that vary: SentencePiece merges with seeded dropout.

A merge-type SentencePiece model joins neighbouring symbols, best score first.
Here each candidate merge may be passed over when its turn comes, independently for
every occurrence of a word.  The draws are seeded per document, so a rerun gets the
same segmentations and another seed gets others; each decodes to the text it came
from.  Without dropout the ids are those of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sources.files import read_source_table

# Words and ids that one Python worker remembers before it starts afresh, and documents it returns at once.
MEMO_WORDS, MEMO_IDS = 400_000, 4_000_000
ROWS_AT_ONCE = 500
# Texts are segmented together up to about this many letters, and their words merged in tables of so many.
LETTERS_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 8_000
SPACE = "▁"
# Pieces consist of spaces followed by letters only or other signs only, and hold no
# line feed.  So runs of either kind can be segmented one by one.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
WORD = re.compile(f" *[{LATIN}]+| *[^ \n{LATIN}]+| +|\n")
MIXED = re.compile(f"[^ ] |\n|[{LATIN}][^{LATIN}]|[^ {LATIN}][{LATIN}]")
PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1
NEVER = 1 << 62
# Longest word whose candidates are looked through one by one.
SHORT = 40
# In tables of words a candidate is its rank, then the row of its left symbol.
ROW_BITS = 6
ROW_MASK = (1 << ROW_BITS) - 1
NO_PAIR = 2**31 - 1
# Pairs of symbols are spread over slots by the upper bits of a product.
SPREAD, SLOT_SHIFT, SLOT_MASK = 0x1E3779B97F4A7C15, 42, 2**20 - 1
# Knuth's generator: the next draw of each word from its last one.
DRAW_STEP, DRAW_ADD = np.uint64(6364136223846793005), np.uint64(1442695040888963407)


class Segmented(NamedTuple):
    """Of each word the number of candidates it had, and of ids, and where these start in ``ids``."""

    turns: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    def and_then(self, other: Segmented) -> Segmented:
        moved = other._replace(starts=other.starts + len(self.ids))
        return Segmented(*map(np.concatenate, zip(self, moved)))


NOTHING = Segmented(*np.zeros((3, 0), np.int64), np.zeros(0, np.int32))


class MergeModel:
    """Pieces and scores of a merge-type SentencePiece model, with spaces as plain spaces."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        by_score = sorted({model.get_score(i) for i in plain}, reverse=True)
        rank = {score: k for k, score in enumerate(by_score)}
        self.ranks = {piece: rank[model.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256 or any(map(MIXED.search, self.ids)):
            raise ValueError("the model needs byte pieces, and no piece may go past the end of a word")
        self.surface = [b""] * model.vocab_size()
        for piece, i in self.ids.items():
            self.surface[i] = piece.encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        # For tables of words: symbols are numbered from 1, and 0 stands for none.
        number = {piece: k for k, piece in enumerate(self.ids, 1)}
        self.id_of = np.array([0, *self.ids.values()], np.int32)
        self.letters = np.zeros(0x110000, np.int32)
        for piece in number:
            if len(piece) == 1:
                self.letters[ord(piece)] = number[piece]
        cuts = ((piece, piece[:i], piece[i:]) for piece in number for i in range(1, len(piece)))
        pairs = sorted((number[a] << 32 | number[b], number[piece], self.ranks[piece]) for piece, a, b in cuts if a in number and b in number)
        self.pairs, self.joined, ranks = np.array([*pairs, (NEVER, 0, 0)], np.int64).T.copy()
        self.pair_ranks = ranks << ROW_BITS
        # Where to look for a pair; where several share a slot, the others are searched for.
        slot = self.pairs[:-1] * SPREAD >> SLOT_SHIFT & SLOT_MASK
        self.slots = np.full(SLOT_MASK + 1, len(slot))
        self.slots[slot] = np.arange(len(slot))
        self.shared = np.zeros(len(slot) + 1, bool)
        self.shared[self.slots[slot[self.slots[slot] != np.arange(len(slot))]]] = True

    def segment(self, word: str, passed: list[int], gaps: Iterator[int]) -> tuple[int, list[int]]:
        """How many candidate merges of ``word`` had their turn, and its ids.

        ``passed`` numbers the candidates to pass over.  When the last of them has had its
        turn, the next is drawn from ``gaps`` and added, so the last is always still to come.
        """
        turn, parts = (self._merge_long if len(word) > SHORT else self._merge_short)(word, passed, gaps)
        out = []
        for part in parts:
            out += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
        return turn, out

    def _merge_short(self, word: str, passed: list[int], gaps: Iterator[int]) -> tuple[int, list[str]]:
        """Look through all candidates for each merge, which is fastest for few symbols."""
        rank_of, parts = self.ranks.get, list(word)
        ranks = [rank_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        turn, drops, drop = 0, 0, passed[0]
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            turn += 1
            if turn > drop:
                drops += 1
                if drops == len(passed):
                    passed.append(turn + next(gaps))
                drop = passed[drops]
                ranks[i] = NEVER
                continue
            parts[i] = piece = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(piece + parts[i + 1], NEVER)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + piece, NEVER)
        return turn, parts

    def _merge_long(self, word: str, passed: list[int], gaps: Iterator[int]) -> tuple[int, list[str]]:
        """Keep the candidates in a heap, so the time hardly grows faster than the word."""
        rank_of, parts = self.ranks.get, list(word)
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry holds the rank of the piece it would make, then the place of its left symbol.
        pairs = enumerate(map(rank_of, map(str.__add__, parts, parts[1:])))
        agenda = [rank << PLACE_BITS | i for i, rank in pairs if rank is not None]
        heapify(agenda)
        turn, drops, drop = 0, 0, passed[0]
        while agenda:
            entry = heappop(agenda)
            i = entry & PLACE_MASK
            j = after[i]
            if j >= end or parts[i] is None or rank_of(piece := parts[i] + parts[j]) != entry >> PLACE_BITS:
                continue  # one of the two has been merged otherwise meanwhile
            turn += 1
            if turn > drop:
                drops += 1
                if drops == len(passed):
                    passed.append(turn + next(gaps))
                drop = passed[drops]
                continue
            parts[i], parts[j] = piece, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of(piece + parts[k])) is not None:
                    heappush(agenda, rank << PLACE_BITS | i)
            if (h := before[i]) >= 0 and (rank := rank_of(parts[h] + piece)) is not None:
                heappush(agenda, rank << PLACE_BITS | h)
        return turn, [part for part in parts if part]

    def segment_all(self, words: list[str], first: np.ndarray, draws: np.ndarray, dropout: float) -> Segmented:
        """Segment many words as ``segment`` does one.

        Candidate number ``first`` is passed over, and from then on each with the chance
        ``dropout``, by random numbers that follow from the word's own in ``draws``.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        turns, counts, starts = (np.zeros(len(words), np.int64) for _ in range(3))
        pool, end = [np.empty(0, np.int32)], 0
        plain = sizes <= SHORT
        if words:
            plain &= np.minimum.reduceat(self.letters[_codes(words)], np.cumsum(sizes) - sizes) > 0
        for i in np.flatnonzero(~plain).tolist():
            turns[i], ids = self.segment(words[i], [int(first[i])], _gaps(dropout, int(draws[i]), 0))
            pool.append(np.array(ids, np.int32))
            counts[i], starts[i] = len(ids), end
            end += len(ids)
        by_size = np.flatnonzero(plain)
        by_size = by_size[np.argsort(sizes[by_size], kind="stable")]
        for k in range(0, len(by_size), WORDS_AT_ONCE):
            some = by_size[k : k + WORDS_AT_ONCE]
            turns[some], counts[some], ids = self._merge_table([words[i] for i in some.tolist()], sizes[some], first[some], draws[some], dropout)
            pool.append(ids)
            starts[some] = end + np.cumsum(counts[some]) - counts[some]
            end += len(ids)
        return Segmented(turns, counts, starts, np.concatenate(pool))

    def _merge_table(self, words: list[str], sizes: np.ndarray, first: np.ndarray, draws: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Let all words have their next candidate at the same time, until none has one left.

        Returns how many candidates and how many ids each word has, and all ids in a row.
        """
        n, rows = len(words), int(sizes[-1]) + 2
        # A column for each word, with an empty row above and below; places count through all rows.
        table = np.zeros((n, rows), np.int32)
        table[:, 1:-1][np.arange(rows - 2) < sizes[:, None]] = self.letters[_codes(words)]
        symbols = table.T.ravel()
        before, after = np.arange(-n, n * (rows - 1)), np.arange(n, n * (rows + 1))
        joined, ranks = np.zeros(n * rows, np.int32), np.full(n * rows, NO_PAIR, np.int32)
        turns = np.zeros(n, np.int64)

        def pair_up(left: np.ndarray) -> None:
            pair = symbols[left].astype(np.int64) << 32 | symbols[after[left]]
            at = self.slots[pair * SPREAD >> SLOT_SHIFT & SLOT_MASK]
            moved = np.flatnonzero((self.pairs[at] != pair) & self.shared[at])
            at[moved] = np.searchsorted(self.pairs, pair[moved])
            joined[left] = self.joined[at]
            ranks[left] = np.where(self.pairs[at] == pair, self.pair_ranks[at] | left // n, NO_PAIR)

        pair_up(np.arange(n, n * (rows - 1)))
        turn = 0
        while len(word := np.flatnonzero((best := ranks.reshape(rows, n).min(0)) < NO_PAIR)):
            turns[word] += 1
            left = (best[word] & ROW_MASK).astype(np.int64) * n + word
            if dropout:
                draws = draws * DRAW_STEP + DRAW_ADD
                since = turn - first[word]
                passed = (since == 0) | (since > 0) & (draws[word] >> np.uint64(11) < dropout * 2**53)
                ranks[left[passed]] = NO_PAIR
                left = left[~passed]
            right = after[left]
            symbols[left], symbols[right], ranks[right] = joined[left], 0, NO_PAIR
            after[left] = beyond = after[right]
            before[beyond] = left
            pair_up(np.concatenate([left, before[left]]))
            turn += 1
        table = symbols.reshape(rows, n).T
        return turns, (table > 0).sum(1), self.id_of[table[table > 0]]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode()[1:]


def _codes(words: list[str]) -> np.ndarray:
    """The code points of all words in a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


class Words:
    """What one Python worker remembers: words, and their segmentations without dropout."""

    def __init__(self, model: MergeModel):
        self.model, self.number, self.found = model, {}, NOTHING

    def look_up(self, words: list[str]) -> np.ndarray:
        """The places of ``words`` in ``found``."""
        new = list(set(words) - self.number.keys())
        if len(self.number) + len(new) > MEMO_WORDS or len(self.found.ids) > MEMO_IDS:
            self.number, self.found = {}, NOTHING
            new = list(set(words))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.found = self.found.and_then(self.model.segment_all(new, np.full(len(new), NEVER), np.zeros(len(new), np.uint64), 0.0))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[MergeModel, Words]:
    model = MergeModel(path)
    return model, Words(model)


def _gaps(dropout: float, key: int, copy: int) -> Iterator[int]:
    """How many candidate merges are made between one passed over and the next."""
    if not dropout:
        yield from repeat(NEVER)
    draws = np.random.default_rng((key % 2**64, copy))
    while True:
        yield from (draws.geometric(dropout, 200) - 1).tolist()


def encode_text(text: str | None, path: str, dropout: float, key: int, copy: int = 0) -> np.ndarray:
    """Ids of a whole text, a space put before it as the model expects; none for an empty one."""
    return encode_texts([text], path, dropout, [(key, copy)])[0]


def encode_texts(texts: list[str | None], path: str, dropout: float, seeds: list[tuple[int, int]]) -> list[np.ndarray]:
    """Ids of many texts, each with draws of its own.

    For every occurrence of a word it is drawn which of its candidates is the first to be
    passed over.  Most words have fewer candidates, so their ids are those without dropout,
    which are remembered.  The others are merged anew.
    """
    model, memo = _loaded(path)
    found = [WORD.findall(" " + text) if text else [] for text in texts]
    words = list(chain.from_iterable(found))
    known = memo.look_up(words)
    segmented = memo.found
    if dropout:
        generators = [np.random.default_rng((key % 2**64, copy)) for key, copy in seeds]
        first = np.concatenate([g.geometric(dropout, len(x)) for g, x in zip(generators, found)]) - 1
        draws = np.concatenate([g.integers(2**64, size=len(x), dtype=np.uint64) for g, x in zip(generators, found)])
        struck = np.flatnonzero(first < segmented.turns[known])
        known[struck] = len(segmented.turns) + np.arange(len(struck))
        segmented = segmented.and_then(model.segment_all([words[i] for i in struck.tolist()], first[struck], draws[struck], dropout))
    counts = segmented.counts[known]
    ends = np.append(0, np.cumsum(counts))
    ids = segmented.ids[np.repeat(segmented.starts[known] - ends[:-1], counts) + np.arange(ends[-1])]
    return np.split(ids, ends[np.cumsum([len(x) for x in found])[:-1]])


def _encode_rows(texts: list[str | None], path: str, dropout: float, seeds: list[tuple[int, int]]) -> list[np.ndarray]:
    """``encode_texts`` for a bounded number of letters at a time."""
    out, start, letters = [], 0, 0
    for end, text in enumerate(texts, 1):
        letters += len(text or "")
        if letters >= LETTERS_AT_ONCE or end == len(texts):
            out += encode_texts(texts[start:end], path, dropout, seeds[start:end])
            start, letters = end, 0
    return out


def _segment_batches(batches: Iterator[pa.RecordBatch], path: str, dropout: float) -> Iterator[pa.RecordBatch]:
    last, copy = None, 0
    for large in batches:
        for start in range(0, large.num_rows, ROWS_AT_ONCE):
            batch = large.slice(start, ROWS_AT_ONCE)
            seeds = []
            for key in batch["key"].to_pylist():
                last, copy = key, copy + 1 if key == last else 0
                seeds.append((key, copy))
            ids = _encode_rows(batch["text"].to_pylist(), path, dropout, seeds)
            decode = _loaded(path)[0].decode
            lengths = np.array([len(x) for x in ids], np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32)), np.concatenate(ids)),
                "n_tokens": lengths,
                "decoded": pa.array([decode(x) for x in ids], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def segment_documents(docs: DataFrame, model_file: str, *, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``(doc_id, ids, n_tokens, decoded)`` for every document.

    ``model_file`` must be readable under the same path on every executor.
    Every occurrence of a word is segmented anew, by draws that depend on ``seed`` and the
    document.  Copies of a row that follow one another, as mixing leaves them, differ too.
    ``decoded`` is the text read back from the ids and equals the input.  Null and
    empty texts have no ids and an empty ``decoded``; other columns are ignored.
    """
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key")).mapInArrow(
        lambda batches: _segment_batches(batches, model_file, dropout),
        "doc_id long, ids array<int>, n_tokens int, decoded string",
    )


def run_segmentations(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Segment every document with the vocabulary file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment_documents(read_source_table(spark, folder, "documents"), model_file)
