"""Importance resampling against a plain computation of the same definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from snaptrail.llm import importance_sampling
from snaptrail.llm.importance_sampling import resample

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i:i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)], len(words)


def expected(docs, target, n, buckets, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, n)[0]) for texts in ([r["text"] for r in docs], target))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for r in docs:
        found, n_words = features(r["text"], n)
        weight = sum(gain(bucket(f)) for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        rows.append([r["doc_id"], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return Counter((*r[:4], drawn.get(id(r))) for r in rows)


@pytest.mark.parametrize("n,head,percent", [(1, 20_000, 10), (2, 20_000, 50), (3, 5, 100)])
def test_draws_equal_a_plain_computation(spark, docs, texts, monkeypatch, n, head, percent):
    monkeypatch.setattr(importance_sampling, "frequent", lambda target, n, f=importance_sampling.frequent: f(target, n, head))
    target = [texts[4][:300], "one TWO three two", None, ""]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    # Rows that are alike in id and text may swap their ranks; the bag stays the same.
    got = resample(docs, benchmark, n=n, buckets=50, percent=percent, least_words=4).collect()
    assert Counter(map(tuple, got)) == expected(docs.collect(), target, n, 50, percent, 4)


def test_documents_like_the_target_are_drawn_more_often(spark):
    rows = [(i, " ".join(("river stone " if i % 2 else "market share ").split() * 20)) for i in range(400)]
    target = spark.createDataFrame([("the river and the stone " * 200,)], "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id bigint, text string"), target, percent=25).where("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 2 for r in drawn) > 80


def test_empty_tables(empty, docs):
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).count() == docs.count()
