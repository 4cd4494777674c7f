"""Aligns the tokens of two tokenizers and counts which of their ids overlap.

All texts of a batch are walked through at once: one vector holds a position in A's
and one in B's tokens for each text. Every step links the two tokens at hand, notes a
cut where both end, and moves on past the one that ends first, or past both. Texts
that are done leave the vector. Long texts enter it in several stretches, each of
which starts where both tokenizers begin a token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snaptrail.llm import byte_bpe
from snaptrail.llm.arrow_text import lists, row_slices, slices
from snaptrail.sources.store import stored

# Tokens of A after which a long text is entered anew, and how many of them are tried for it.
STRETCH, TRIES = 256, 32
# The most frequent pairs of ids are sent to every task (24 bytes each); others are joined.
HEAD = 500_000
# Tokens of A that are aligned at once; a longer text forms a batch of its own.
BATCH_TOKENS = 200_000
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Vocabularies:
    """Bytes of the tokens of a byte-level BPE (A) and of a sentence-piece model (B)."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.ranks, self.pieces = ranks, SentencePieceProcessor(model_proto=pieces)
        table = byte_bpe.token_bytes(ranks)
        self.a = [table.get(i, b"") for i in range(max(table) + 1)]
        size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(size)]
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v], np.int64) for v in (self.a, self.b))
        # Each id as text with the mark that follows it: "," within a group, then "|" or ";".
        self.marked = [[f"{i}{mark}" for mark in marks for i in range(len(v))] for v, marks in ((self.a, ",|"), (self.b, ",;"))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none if their bytes differ from those of the text after a space."""
        if text:
            want = b" " + text.encode()
            b = self.pieces.encode(text, num_threads=1)
            if b"".join(map(self.b.__getitem__, b)) == want:
                a = byte_bpe.encode_text(" " + text, self.ranks)
                if b"".join(map(self.a.__getitem__, a.tolist())) == want:
                    return a.astype(np.int32), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@cache
def vocabularies(ranks: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(ranks, pieces)


class Aligned(NamedTuple):
    """Links as positions in all tokens of a batch, by A and then B; ``cut``: whether both tokens end there."""

    a: np.ndarray
    b: np.ndarray
    cut: np.ndarray


def stretches(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray) -> np.ndarray:
    """Positions of A's tokens where texts, and later stretches of long ones, are entered."""
    sizes = np.diff(a_from)
    starts = a_from[:-1][sizes > 0]
    long = np.flatnonzero(sizes > STRETCH + TRIES)
    if len(long):
        tried = np.concatenate([np.arange(a_from[k] + STRETCH, a_from[k + 1] - TRIES, STRETCH) for k in long])[:, None] + np.arange(TRIES)
        both = b_ends[np.searchsorted(b_ends, a_ends[tried - 1])] == a_ends[tried - 1]
        starts = np.sort(np.append(starts, tried[both.any(1), both.argmax(1)[both.any(1)]]))
    return starts


def align(a_sizes: np.ndarray, b_sizes: np.ndarray, a_from: np.ndarray) -> Aligned:
    """Link the tokens of a batch, given as their sizes in bytes one text after the other.
    ``a_from``: where each text begins in A's tokens, and the end."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    i = stretches(a_ends, b_ends, a_from)
    stop = np.append(i[1:], len(a_ends))
    j = np.searchsorted(b_ends, a_ends[i] - a_sizes[i], "right")
    steps = []
    while len(i):
        a, b = a_ends[i], b_ends[j]
        steps.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    if not steps:
        return Aligned(*(np.zeros(0, np.int64),) * 2, np.zeros(0, bool))
    a, b, cut = map(np.concatenate, zip(*steps, strict=True))
    order = np.argsort(a + b, kind="stable")
    return Aligned(a[order], b[order], cut[order])


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_from: np.ndarray, b_from: np.ndarray, found: Aligned, marked: list[list[str]]) -> Iterator[str]:
    """For each text, its groups as ``a1,a2|b1;a3|b2,b3``."""
    a_last, b_last = (np.bincount(x[found.cut], minlength=n).astype(bool) for x, n in ((found.a, len(a_ids)), (found.b, len(b_ids))))
    a_group, b_group = (np.cumsum(x) - x for x in (a_last, b_last))
    # All tokens of A in a group come before those of B.
    place = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    texts = [*map(marked[0].__getitem__, (a_ids + a_last * (len(marked[0]) // 2)).tolist()),
             *map(marked[1].__getitem__, (b_ids + b_last * (len(marked[1]) // 2)).tolist())]
    texts = list(map(texts.__getitem__, place.tolist()))
    for start, end in zip(a_from[:-1] + b_from[:-1], a_from[1:] + b_from[1:], strict=True):
        yield "".join(texts[start:end])[:-1]


def encoded(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """``[row, doc_id, a, b]``: the ids of both tokenizers, written and read back. ``row`` numbers the rows."""
    sent = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = vocabularies(*sent.value)
        for b in (part for whole in batches for part in slices(whole, "text")):
            a_ids, b_ids = zip(*(by.encode(t.as_py()) for t in b.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists(a_ids, pa.int32()), lists(b_ids, pa.int32())], ["doc_id", "a", "b"])

    key = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, a array<int>, b array<int>")
    return stored(ids.select(F.monotonically_increasing_id().alias("row"), "doc_id", "a", "b"), "token-ids")


def ends(sizes: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(sizes.to_numpy()))


class Batch:
    """The ids of a batch of texts, their links, and each link's pair of ids as one number."""

    def __init__(self, b: pa.RecordBatch, by: Vocabularies):
        (self.a_ids, self.a_from), (self.b_ids, self.b_from) = (
            (c.flatten().to_numpy(), ends(c.value_lengths())) for c in (b.column("a"), b.column("b")))
        self.links = align(by.a_sizes[self.a_ids], by.b_sizes[self.b_ids], self.a_from)
        self.pairs = self.b_ids[self.links.b].astype(np.int64) * len(by.a) + self.a_ids[self.links.a]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each text."""
        total = np.append(0, np.cumsum(values, dtype=np.int64))
        return np.diff(total[np.searchsorted(self.links.a, self.a_from)])


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield from row_slices(b, ends(b.column("a").value_lengths()), BATCH_TOKENS)


def pair_counts(ids: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """``[pair, n, best]``: how many links hold each pair of ids, and whether no pair with the same id of B has more."""
    sent = ids.sparkSession.sparkContext.broadcast((ranks, pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = vocabularies(*sent.value)
        for b in small(batches):
            pairs, n = np.unique(Batch(b, by).pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    a_size = len(vocabularies(ranks, pieces).a)
    counts = stored(ids.select("a", "b").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    b_id = F.floor(F.col("pair") / a_size)
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return stored(counts.withColumn("b_id", b_id).join(most, "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def align_tokenizers(docs: DataFrame, ranks: bytes, pieces: bytes, head: int = HEAD) -> DataFrame:
    """``[doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256]`` for every whole ``text``.

    Links are pairs of an A and a B token that share bytes; groups lie between places where
    both end a token. A link's count is how many links of the whole corpus hold the same ids.
    ``n_best`` counts links whose count is the highest of their B id, ``count_sum`` adds up the
    counts. Texts that are null, empty or changed by a tokenizer have no tokens: zeros and an
    empty text in place of the hash. There is a row for each row of ``docs``, also for null or
    repeated ids; other columns are ignored. ``ranks`` and ``pieces``: the vocabulary files' bytes."""
    ids = encoded(docs, ranks, pieces)
    counts = pair_counts(ids, ranks, pieces)
    # Rarer pairs are joined; with the frequent ones gone, none of them can crowd a task.
    top = counts.orderBy(F.desc("n"), "pair").limit(head).toPandas()
    top = top.sort_values("pair").to_numpy(np.int64).T if len(top) else np.zeros((3, 0), np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((ranks, pieces, top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *files, (known, n, best) = sent.value
        by = vocabularies(*files)
        for b in small(batches):
            x = Batch(b, by)
            place = np.minimum(np.searchsorted(known, x.pairs), max(0, len(known) - 1))
            hit = known[place] == x.pairs if len(known) else np.zeros(len(x.pairs), bool)
            place = place[hit]
            values = [np.zeros(len(hit), np.int64) for _ in range(2)]
            for v, table in zip(values, (best, n), strict=True):
                v[hit] = table[place]
            hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in group_texts(x.a_ids, x.b_ids, x.a_from, x.b_from, x.links, by.marked)]
            rare = np.split(x.pairs[~hit], np.cumsum(x.sums(~hit))[:-1])
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), b.column("doc_id"), *(pa.array(v, pa.int64()) for v in (
                    np.diff(x.a_from), np.diff(x.b_from), x.sums(x.links.cut), x.sums(np.ones(len(hit))), x.sums(values[0]), x.sums(values[1]))),
                 pa.array(hashes, pa.string()), lists(rare, pa.int64())],
                ["row", "doc_id", *NUMBERS, "groups_sha256", "rare"])

    key = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(ids.mapInArrow(score, f"row bigint, doc_id {key}, {', '.join(f'{c} bigint' for c in NUMBERS)}, groups_sha256 string, rare array<bigint>"), "aligned")
    rest = scored.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row") \
        .agg(F.sum(F.col("best").cast("bigint")).alias("more_best"), F.sum("n").alias("more"))
    add = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return scored.join(rest, "row", "left").select("doc_id", *NUMBERS[:4], add("n_best", "more_best"), add("count_sum", "more"), "groups_sha256")
