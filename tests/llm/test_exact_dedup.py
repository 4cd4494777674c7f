"""Exact duplicates against a plain grouping of the normalised texts."""

import hashlib
import re
from collections import Counter

import pytest

from snaptrail.llm import exact_dedup


def expected(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in rows]
    ids, sizes = {}, Counter(texts)
    for r, t in zip(rows, texts, strict=True):
        ids.setdefault(t, []).append(r["doc_id"])
    least = {t: min((i for i in x if i is not None), default=None) for t, x in ids.items()}
    return Counter((r["doc_id"], least[t], sizes[t], hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, texts, strict=True)), len(ids)


@pytest.mark.parametrize("block,large", [(8_192, 1_000), (7, 1_000), (100, 3)])
def test_copies_equal_brute_force(docs, monkeypatch, block, large):
    monkeypatch.setattr(exact_dedup, "LARGE", large)
    more = docs.withColumnRenamed("text", "t").selectExpr("doc_id + 100 as doc_id", "replace(t, ' ', ' \t\n') as text")
    rows = docs.select("doc_id", "text").unionByName(more).unionByName(docs.select("doc_id", "text").where("doc_id = 3"))
    got = exact_dedup.find_copies(rows, block).collect()
    want, groups = expected(rows.collect())
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in kept}) == groups and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_blocks_in_another_order_are_another_text(spark):
    texts = ["aabb", "bbaa", "aa", "aabbaa", "aabb", "aaaabb", "aabbaabb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.find_copies(rows, 2).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0, 5: 5, 6: 6}


def test_empty_table(empty):
    assert exact_dedup.find_copies(empty).count() == 0
