"""Near duplicates and repeated passages against brute force."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snaptrail.llm import ngram_join, repeated_text

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def groups(rows):
    """Smallest id that each row reaches."""
    sets = [ngrams(r["text"]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for r, row in zip(root, rows, strict=True):
        least[r] = min((x for x in (least.get(r), row["doc_id"]) if x is not None), default=None)
    return Counter((row["doc_id"], len(s), least[r]) for row, s, r in zip(rows, sets, root, strict=True))


def test_near_duplicates_equal_brute_force(docs):
    assert Counter(map(tuple, ngram_join.similar_documents(docs).collect())) == groups(docs.collect())


def test_ngrams_are_dealt_out_evenly(docs, monkeypatch):
    """Many ranges, and every one of them small."""
    monkeypatch.setattr(ngram_join, "RANGE_SIZE", 100)
    test_near_duplicates_equal_brute_force(docs)
    monkeypatch.setattr(ngram_join, "RANGE_SIZE", 2_000_000)
    shared = {n: Counter(map(tuple, ngram_join.shared_counts(docs, n).collect())) for n in (1, 50)}
    assert shared[1] == shared[50]


def test_texts_without_id_link_others(spark):
    words = [f"w{i}" for i in range(120)]
    rows = spark.createDataFrame([(k, " ".join(words[i:i + 100])) for k, i in ((7, 0), (None, 10), (8, 20))], "doc_id bigint, text string")
    found = Counter(map(tuple, ngram_join.similar_documents(rows).collect()))
    assert found == groups(rows.collect()) == Counter([(7, 96, 7), (None, 96, 7), (8, 96, 7)])


def test_large_blocks_are_joined_in_parts(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SIZE", 1)
    known = docs.where("doc_id is not null")
    assert Counter(map(tuple, ngram_join.similar_documents(known).collect())) == groups(known.collect())


def test_crowds_of_near_copies_are_not_compared_pair_by_pair(monkeypatch):
    """600 copies with a changed word each, and 300 with so many that they are linked with none."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    texts = [[rng.random() if i in changed else w for i, w in enumerate(words)]
             for changed in (set(rng.sample(range(200), 1 if k % 3 else 60)) for k in range(900))]
    sets = ngram_join.ngram_sets(pa.array([" ".join(map(str, t)) for t in texts]))
    compared, near = [], ngram_join.Tree.near

    def counted(tree, row):
        found = near(tree, row)
        compared.append(len(found))
        return found

    monkeypatch.setattr(ngram_join.Tree, "near", counted)
    assert ngram_join.link(sets).tolist() == [1 if k % 3 else k for k in range(900)]
    assert sum(compared) < 5 * len(sets)


def test_one_of_each_group_stays(docs):
    rows = docs.where("doc_id is not null").collect()
    left = ngram_join.one_of_each_group(docs.where("doc_id is not null")).collect()
    sets = [ngrams(r["text"]) for r in left if ngrams(r["text"])]
    assert all(100 * len(a & b) < 75 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert {c for _, n, c in groups(rows) if n} == {r["doc_id"] for r in left if ngrams(r["text"])}


@pytest.fixture(scope="module")
def shared_passages(spark):
    """Passages of 250 to 700 bytes, each in many different surroundings, and some of these twice."""
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [noise(n) for n in (250, 370, 395, 420, 700)]
    texts = [noise(rng.randint(0, 300)) + p + noise(rng.randint(0, 300)) for p in passages for _ in range(12)]
    texts += [t[rng.randint(0, 40):] + "x" for t in texts[::7]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)


@pytest.mark.parametrize("crowd,most_runs", [(16, 10_000), (2, 10_000), (2, 3), (100, 1)])
def test_passages_in_many_surroundings_equal_brute_force(shared_passages, monkeypatch, crowd, most_runs):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "MOST_RUNS", most_runs)
    test_repeated_text_equals_brute_force(shared_passages)


def test_runs_compared_in_slices_equal_brute_force(shared_passages, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE", 3_000)
    test_repeated_text_equals_brute_force(shared_passages)


def text_batch(texts):
    n = len(texts)
    return pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), pa.array([0] * n, pa.int64()), pa.array(texts)], ["ref", "base", "text"])


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE", 1_000)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(n)) for n in (5_000, 300, 450, 1_000, 0, 2_399)]
    texts.append(texts[0][700:4_000])
    found = {}
    for ref, start, last, anchor, _ in repeated_text.sliced_runs(text_batch(texts), 200):
        for r, a, b, h in zip(ref, start, last, anchor, strict=True):
            for at in range(a, b + 1):
                assert (r, at) not in found
                found[r, at] = h
    size = repeated_text.LENGTH
    assert found.keys() == {(r, at) for r, t in enumerate(texts) for at in range(len(t) - size + 1)}
    assert all(found[6, at] == found[0, at + 700] for at in range(3_300 - size + 1))


def test_memory_does_not_grow_with_the_texts():
    letters = np.random.default_rng(2).integers(97, 123, 3_000_000).astype(np.uint8).tobytes().decode()
    for texts in ([letters], [letters[i:i + 3_000] for i in range(0, len(letters), 3_000)]):
        batch = text_batch(texts)
        tracemalloc.start()
        for _ in repeated_text.sliced_runs(batch, 200):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 60_000_000


def test_repeated_text_equals_brute_force(docs):
    rows, size = docs.collect(), repeated_text.LENGTH
    texts = [(r["text"] or "").encode() for r in rows]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for r, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[r["doc_id"], len(t), int(gone.sum()), runs, np.frombuffer(t, np.uint8)[~gone].tobytes()] += 1
    got = repeated_text.remove_repeated_text(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == want


def test_merged_suffix_orders_find_all_repeats(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", 700)
    data = np.random.default_rng(1).integers(0, 3, 2_000).astype(np.uint8)
    data = np.concatenate([data, data[100:900], np.zeros(900, np.uint8), data[:450]])
    n = len(data) - repeated_text.LENGTH + 1
    windows = [data[i:i + repeated_text.LENGTH].tobytes() for i in range(n)]
    seen = Counter(windows)
    counted = np.arange(len(data)) < n
    assert repeated_text.repeated_windows(data, counted)[:n].tolist() == [seen[w] > 1 for w in windows]


def test_empty_tables(empty):
    assert ngram_join.similar_documents(empty).count() == 0
    assert repeated_text.remove_repeated_text(empty).count() == 0
