import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab T.,!'s  \n\t1é\x1c\x85\xa0　日"), max_size=50))
def test_words_give_the_ids_of_the_text(text):
    expected = [*TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
    assert token_files.encode_texts([text], FILE, 2)[0].tolist() == expected


def test_names_of_added_tokens_stand_for_them():
    for text in ("a <|endoftext|> b", "a  <|endoftext|><|endoftext|>b<|endoftext", "<|endoftext|>", "a\n\n<|endoftext|>\n"):
        expected = [*TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
        assert 50256 in expected and token_files.encode_texts([text], FILE, 2)[0].tolist() == expected


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=40))
def test_codes_round_trip(ranks):
    control, codes = token_files.pack(np.array(ranks, np.uint32))
    assert len(control) == -(-len(ranks) // 4)
    assert len(codes) == sum(1 + (r > 0xFF) + (r > 0xFFFF) + (r > 0xFFFFFF) for r in ranks)
    assert token_files.unpack(control, codes, len(ranks)).tolist() == ranks


def test_files_of_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = sorted(token_files.run_token_files(spark, folder, os.path.dirname(FILE)).collect())
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    start = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = [*TOKENIZER.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_rows(spark, documents, tmp_path):
    docs = documents([(4, "a b"), (4, "c d e"), (None, "x"), (None, None), (1, ""), (9, "long " * 40_000)])
    docs = docs.withColumn("ids", F.lit("i")).withColumn("segment", F.lit(1))
    token_files.write_tokens(docs, f"{tmp_path}/some", FILE, end_id=2)
    rows = token_files.read_tokens(spark, f"{tmp_path}/some").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 4, 4, 9]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert TOKENIZER.decode(np.frombuffer(rows[-1].ids, "<u4")[:-1].tolist()) == "long " * 40_000
    token_files.write_tokens(docs.limit(0), f"{tmp_path}/none", FILE, end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0
