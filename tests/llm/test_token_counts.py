import os
import random

import pytest
from tokenizers import Tokenizer

from lakeferry.llm.token_counts import MergeRanks, count_texts, with_token_counts

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# All texts here are made up for the tests.
ODD_TEXTS = [
    None, "", "   \n", "a", "I'S it's DON'T 're''s", "aaaaaaa aaa aaaa aa",
    "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext", "<|<|endoftext|>|>",
    "x\x1cy \x1d\x1f \x85z \xa0　 w", "\x00\x01​﻿", "é ́a", "İstanbul ΣΑΣ ß ﬁ",
    "日本語の文字 한국어", "😀👍🏽", "12345 ٣٤", "ab" * 1000, "a" * 5001, "thequickbrownfox" * 3000,
]


def expected(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_counts_equal_those_of_the_tokenizer_on_odd_texts():
    assert count_texts(ODD_TEXTS, TOKENIZER_FILE) == expected(ODD_TEXTS)


def test_counts_equal_those_of_the_tokenizer_on_random_texts():
    draw = random.Random(1)
    parts = ["a", "b", "th", "e", "ing", " ", "'s", "É", "\n", "1", "$", "…", "́", "ß", "中", "<|endoftext|>", "\x1f", "A"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(2000)]
    texts += ["".join(chr(draw.choice([draw.randrange(0x250), draw.randrange(0xD800)])) for _ in range(200)) for _ in range(50)]
    assert count_texts(texts, TOKENIZER_FILE) == expected(texts)


def test_every_row_gets_a_count(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "copy"), (3, "a", "copy"), (None, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = expected([text for _, text, _ in rows])
    found = with_token_counts(docs, TOKENIZER_FILE, limit=3)
    wanted = [(i, len((text or "").encode()), n, n > 3) for (i, text, _), n in zip(rows, counts)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_a_text_at_the_limit_is_not_over_it(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three four")], "doc_id long, text string")
    assert {r.doc_id: r.over_limit for r in with_token_counts(docs, TOKENIZER_FILE, limit=3).collect()} == {1: False, 2: True}


def test_an_empty_table_gives_an_empty_result(spark):
    assert with_token_counts(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER_FILE, limit=3).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        MergeRanks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
