"""Byte-level BPE encoding and decoding of whole documents.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel. Where both neighbours of an overlap begin a pre-token at the same
place, they agree from there on, so the text can be cut there. The pieces
between such places are encoded independently, and their ids joined in order.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.arrow_text import lists

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far beyond its end a match of the pattern can depend on the text.
LOOKAHEAD = 3
# Longer runs of white space can exhaust the stack of the library's pattern search.
LONG = 10_000
LONG_SPACES = regex.compile(rf"(?<!\s)\s{{{LONG},}}")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read once where the job starts (about 1 MB) and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


@cache
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a text of any kind.

    A long run of white space is one pre-token, but for its last character if text
    follows, and is merged apart from the rest."""
    bpe, ids, at = encoding(ranks), [], 0
    for m in LONG_SPACES.finditer(text) if len(text) >= LONG else ():
        end = m.end() - (m.end() < len(text))
        ids += bpe.encode_ordinary(text[at:m.start()]) + encoding(ranks, "(?s:.+)").encode_ordinary(text[m.start():end])
        at = end
    return np.array(ids + bpe.encode_ordinary(text[at:]), np.int32)


@cache
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def joined_bytes(ids: pa.ListArray, table: dict[int, bytes]) -> Iterator[bytes | None]:
    """The bytes of each list of ids; null gives null."""
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    for there, start, end in zip(ids.is_valid().to_pylist(), ends, ends[1:], strict=False):
        yield b"".join(map(table.__getitem__, values[start:end].tolist())) if there else None


def chunk_starts(text: str, pattern: regex.Pattern, last: bool) -> list[int]:
    """Places in a chunk where a pre-token begins after a character other than white
    space, as far as text beyond the chunk can't move them."""
    end = len(text) if last else len(text) - LOOKAHEAD
    return [m.start() for m in pattern.finditer(text) if 0 < m.start() <= end and not text[m.start() - 1].isspace()]


def find_cuts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``[digest, cuts]``: places where each text of ``[digest, text]`` can be cut.

    Chunk k + 1 may start inside a pre-token, so its first starts are only
    candidates; one that chunk k shares is right if chunk k's own are right. Once
    two chunks share none in their overlap, the rest of that text stays whole."""
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for b in batches:
            head, tail = [], []
            for k, text, last in zip(*(b.column(c).to_pylist() for c in ("k", "chunk", "last")), strict=True):
                at = np.array(chunk_starts(text, pattern, last), np.int64)
                head.append(at[at < overlap] + k * chunk)
                tail.append(at[at >= chunk] + k * chunk)
            yield pa.RecordBatch.from_arrays(
                [b.column("digest"), b.column("k"), lists(head, pa.int64()), lists(tail, pa.int64())],
                ["digest", "k", "head", "tail"])

    chunks = texts.select("digest", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("k")) \
        .select("digest", "k", F.col("text").substr(F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("chunk"),
                ((F.col("k") + 1) * chunk + overlap >= F.length("text")).alias("last")) \
        .repartition("digest", "k")
    w = Window.partitionBy("digest").orderBy("k")
    shared = chunks.mapInArrow(starts, "digest string, k int, head array<bigint>, tail array<bigint>") \
        .select("digest", "k", F.array_min(F.array_intersect("tail", F.lead("head").over(w))).alias("cut"))
    proven = F.min(F.col("cut").isNotNull()).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return shared.select("digest", "cut", proven.alias("proven")).groupBy("digest").agg(
        F.array_sort(F.collect_list(F.when(F.col("proven"), F.col("cut")))).alias("cuts"))


def encode_documents(docs: DataFrame, ranks: bytes, chunk: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """``[doc_id, ids]``: the token ids of every whole ``text``, without special tokens.

    Null and empty texts have no ids. Ids that are null or repeat are kept, a row for
    each row of ``docs``; its other columns are ignored. Texts over ``chunk``
    characters are encoded in pieces by several tasks."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 1_000) for i in range(0, b.num_rows, 1_000)):
                ids = [encode_text(t.as_py() or "", ranks) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists(ids, pa.int32())], [*part.schema.names[:-1], "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    long = F.length("text") > chunk
    short = docs.where(~F.coalesce(long, F.lit(False))).mapInArrow(encode, f"doc_id {key}, ids array<int>")

    rows = docs.where(long).withColumn("digest", F.sha2("text", 256))
    texts = rows.select("digest", "text").dropDuplicates(["digest"])
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts"), F.array(F.length("text").cast("long")))
    pieces = texts.join(find_cuts(texts, chunk, overlap), "digest") \
        .select("digest", "text", ends.alias("ends"), F.posexplode(F.slice(ends, 2, F.size(ends))).alias("piece", "end")) \
        .select("digest", "piece", F.expr("substring(text, int(ends[piece]) + 1, int(end - ends[piece]))").alias("text")) \
        .repartition("digest", "piece")
    joined = pieces.mapInArrow(encode, "digest string, piece int, ids array<int>").groupBy("digest").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"])).alias("ids"))
    return short.unionByName(rows.select("doc_id", "digest").join(joined, "digest").select("doc_id", "ids"))


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for; null gives null. Bytes need not be
    valid UTF-8 where the ids are only part of a text."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array(joined_bytes(column, token_bytes(ranks)), pa.binary())

    return decode(ids)
