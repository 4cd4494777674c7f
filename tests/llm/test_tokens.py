"""Tokenizing operators against the tokenizer libraries themselves."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrail.llm import byte_bpe, token_counts, token_files
from snaptrail.session import work_root


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def model():
    with open(path("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("chunk,overlap", [(32_768, 1_024), (64, 24)])
def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, docs, texts, chunk, overlap):
    ranks = byte_bpe.read_ranks(path("byte_bpe_50k.tiktoken"))
    library = byte_bpe.encoding(ranks)
    got = byte_bpe.encode_documents(docs, ranks, chunk, overlap).withColumn("raw", byte_bpe.decode_ids(F.col("ids"), ranks)).collect()
    want = Counter((r["doc_id"], tuple(library.encode_ordinary(r["text"] or "")), (r["text"] or "").encode()) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["raw"])) for r in got) == want


def test_token_counts_equal_the_library(docs, model):
    library = Tokenizer.from_str(model)
    n = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), n(r["text"]), n(r["text"]) > 100) for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, model, limit=100).collect())) == want


def test_special_strings_are_treated_as_the_library_does(spark, model):
    texts = ["a<|endoftext|>b", "<|ENDOFTEXT|>", "it's<|startoftext|> THE'S"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    library = Tokenizer.from_str(model)
    assert [r["n_tokens"] for r in token_counts.count_tokens(docs, model).orderBy("doc_id").collect()] == \
        [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_all_ids_in_order(spark, docs, model, encoding):
    folder = work_root(spark, "test-token-files")
    token_files.write_token_files(docs, model, folder, encoding=encoding)
    rows = token_files.read_token_files(spark, folder).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    library = Tokenizer.from_str(model)
    want = Counter((r["doc_id"], (*library.encode(r["text"] or "", add_special_tokens=False).ids, 1)) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in rows) == want
    keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert keys == sorted(keys)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert all(r["crc"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_empty_tables(spark, empty, model):
    assert byte_bpe.encode_documents(empty, byte_bpe.read_ranks(path("byte_bpe_50k.tiktoken"))).count() == 0
    assert token_counts.count_tokens(empty, model).count() == 0
    folder = work_root(spark, "test-token-files")
    token_files.write_token_files(empty, model, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
