"""Draws documents that resemble a target corpus, by hashed word sequences.

Each run of 1 to n words is a feature that falls into a bucket by its CRC-32. What a
bucket gains is how much more often the target corpus hits it than the documents do.
Frequent words of the target corpus, with their CRC states, and its frequent pairs,
with their buckets, are looked up; features not among them are computed, a longer run
from the state of its beginning. Either way the bucket and the totals are exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.arrow_text import slices
from snaptrail.sources.store import stored

# Frequent words, and frequent pairs, that are sent to every task.
HEAD = 20_000
# Digits, small letters and all bytes of non-ASCII characters make words; capital letters become small.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class States(dict):
    """CRC-32 of words; those not in the head are computed each time."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Hashing:
    """Buckets of all runs of 1 to ``n`` words."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], n: int, buckets: int):
        self.n, self.buckets = n, buckets
        self.states = States((w, zlib.crc32(w)) for w in words)
        self.pairs = {p: zlib.crc32(b" " + p[1], self.states[p[0]]) for p in pairs}

    def of(self, words: list[bytes]) -> np.ndarray:
        states = list(map(self.states.__getitem__, words))
        found = [states]
        for length in range(2, self.n + 1):
            ends = words[length - 1:]
            if length == 2:
                states = [self.pairs[p] if p in self.pairs else zlib.crc32(b" " + p[1], s) for p, s in zip(pairwise(words), states, strict=False)]
            else:
                states = [zlib.crc32(b" " + w, s) for w, s in zip(ends, states, strict=False)]
            found.append(states)
        return np.concatenate([np.array(s, np.int64) for s in found]) % self.buckets


@cache
def hashing(words: tuple[bytes, ...], pairs: tuple[tuple[bytes, bytes], ...], n: int, buckets: int) -> Hashing:
    return Hashing(list(words), list(pairs), n, buckets)


def frequent(target: DataFrame, n: int, head: int = HEAD) -> tuple[tuple[bytes, ...], tuple[tuple[bytes, bytes], ...]]:
    """The ``head`` most frequent words and, if runs have more than one, pairs of all texts of ``target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in slices(whole, "text")):
            seen: Counter[tuple[bytes, ...]] = Counter()
            for text in b.column("text"):
                words = words_of(text.as_py())
                seen.update(zip(words, strict=True))
                if n > 1:
                    seen.update(pairwise(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(f) for f in seen], pa.int32()), pa.array([b" ".join(f) for f in seen], pa.binary()), pa.array(seen.values(), pa.int64())],
                ["length", "feature", "n"])

    counted = target.select("text").mapInArrow(count, "length int, feature binary, n bigint").groupBy("length", "feature").agg(F.sum("n").alias("n"))
    top = lambda length: [bytes(r["feature"]) for r in counted.where(F.col("length") == length).orderBy(F.desc("n"), "feature").limit(head).collect()]
    return tuple(top(1)), tuple(tuple(p.split(b" ")) for p in top(2)) if n > 1 else ()


def bucket_totals(docs: DataFrame, head, n: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task adds up its own first."""
    sent = docs.sparkSession.sparkContext.broadcast(head)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, total = hashing(*sent.value, n, buckets), np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column("text"):
                total += np.bincount(by.of(words_of(text.as_py())), minlength=buckets) if text.is_valid else 0
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in docs.select("text").mapInArrow(add, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of both corpora's smoothed bucket frequencies."""
    n, all_docs, all_target = len(docs), float(docs.sum()) + len(docs), float(target.sum()) + len(docs)
    return np.array([math.floor(1000 * math.log((float(target[i]) + 1) * all_docs / ((float(docs[i]) + 1) * all_target))) for i in range(n)], np.int64)


def weighted(docs: DataFrame, head, gains: np.ndarray, n: int) -> DataFrame:
    """``[doc_id, n_words, n_features, weight]``: the floored mean gain of each text's features."""
    sent = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = sent.value
        by = hashing(*head, n, len(gains))
        for b in batches:
            rows = []
            for text in b.column("text"):
                words = words_of(text.as_py())
                found = by.of(words)
                rows.append((len(words), len(found), int(gains[found].sum()) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {key}, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``doc_id``; a null id counts as empty."""
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... for the ``percent`` of rows with ``able`` that have the highest ``score``.

    Scores are whole numbers within some 100,000, so one row for each tells how many rows
    stand before it; only rows of the same score are sorted together, by ``doc_id``."""
    counts = rows.where("able").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    before, first = 0, []
    drawn = percent * rows.where("able").count() // 100
    for r in counts.orderBy(F.desc("score")).collect():
        if before >= drawn:
            break
        first.append((r["score"], before))
        before += r["n"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(first, "score bigint, before bigint"))
    least = first[-1][0] if first else None
    chosen = F.col("able") & (F.col("score") >= F.lit(least)) if first else F.lit(False)
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    top = rows.where(chosen).join(starts, "score").withColumn("rank", place).drop("before") \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return top.unionByName(rows.where(~chosen).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, *, n: int = 1, buckets: int = 10_000, seed: int = 2024, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``[doc_id, n_features, weight, score, rank]``: draw ``percent`` of the documents, without replacement
    and with probabilities that grow with their likeness to ``target``.

    A document's weight is the floored mean gain of its features in thousandths, its score
    adds noise. Those of at least ``least_words`` words are ranked by score, ties by smaller
    ``doc_id`` (null last); ``rank`` is null for the others and for those not drawn. Null and
    empty texts have no features and weight 0. There is a row for each row of ``docs``, also
    for repeated ids. Columns other than ``doc_id`` and ``text`` are ignored."""
    head = frequent(target, n)
    gains = bucket_gains(*(bucket_totals(t, head, n, buckets) for t in (docs, target)))
    scored = weighted(docs, head, gains, n).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(seed)).alias("score"), (F.col("n_words") >= least_words).alias("able"))
    return ranked(stored(scored, "scored"), percent).select("doc_id", "n_features", "weight", "score", "rank")
