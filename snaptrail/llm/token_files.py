"""Token ids of a corpus as Parquet files: written in document order, read in parts.

Each row holds a document's ids as a list, with its number of tokens and where it
starts. Ids are dictionary- or delta-encoded. Row groups and pages have chosen
sizes, and the files carry column and page indexes, so that a reader can fetch
only the metadata, or only the ids of a range of documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.arrow_text import lists
from snaptrail.llm.words import WordTokenizer

# Words whose ids a Python process remembers (about 100 bytes each).
REMEMBERED = 500_000
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


class WordIds(dict):
    """Ids of a string without blanks, as little-endian 32-bit integers; unknown ones are
    encoded when first asked for."""

    def __init__(self, model: str):
        super().__init__({"": b""})
        self.tokenizer = WordTokenizer(model)

    def __missing__(self, word: str) -> bytes:
        parts, found = self.tokenizer.read(word)
        ids = b"".join(map(self.__getitem__, parts)) if parts else struct.pack(f"<{len(found)}I", *found)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


@cache
def word_ids(model: str) -> WordIds:
    return WordIds(model)


def write_token_files(docs: DataFrame, model: str, path: str, end_id: int = 1, encoding: str = "dictionary") -> None:
    """Encode every whole ``text`` and write ``[doc_id, part, offset, n_tokens, ids]`` to ``path``, a new
    folder, in ascending order of ``doc_id`` (null first) over the files and in them.

    ``end_id`` closes each document, so that null and empty texts have one id. ``model``:
    the JSON text of a tokenizer that drops white space and joins nothing across it.
    ``encoding``: "dictionary" or "delta". ``part`` numbers the files and ``offset`` counts
    the ids before a document in its file. Rows with the same id are all kept."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding is dictionary or delta")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, before = word_ids(sent.value).__getitem__, TaskContext.get().partitionId(), 0
        for b in batches:
            for rows in (b.slice(i, 1_000) for i in range(0, b.num_rows, 1_000)):
                ids = [np.frombuffer(b"".join(map(ids_of, (t.as_py() or "").replace("\n", " ").split(" "))) + end, "<i4")
                       for t in rows.column("text")]
                n = np.array([len(x) for x in ids], np.int64)
                offsets = before + np.cumsum(n) - n
                before += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(n), part, np.int32)), pa.array(offsets), pa.array(n), lists(ids, pa.int32())],
                    ["doc_id", "part", "offset", "n_tokens", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(encode, f"doc_id {key}, part int, offset bigint, n_tokens bigint, ids array<int>") \
        .write.options(**{
            "parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES,
            "parquet.enable.dictionary": str(encoding == "dictionary").lower(),
            "parquet.writer.version": "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0",
        }).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``[doc_id, start, n_tokens, ids]``; ``start`` counts the ids of all documents before.

    Spark reads only the columns in use, and with a filter on ``doc_id`` only the row
    groups and pages that can hold it. The parts' totals, a row for each file, are
    summed first."""
    found = spark.read.parquet(path)
    before = 0
    starts = []
    for part, n in sorted(found.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts.append((part, before))
        before += n
    first = spark.createDataFrame(starts, T.StructType([T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType())]))
    return found.join(F.broadcast(first), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: str) -> Column:
    """Unsigned crc32 of a column of ids as little-endian 32-bit integers; null gives null."""
    @F.arrow_udf("bigint")
    def crc(column: pa.Array) -> pa.Array:
        return pa.array([None if not v.is_valid else zlib.crc32(v.values.to_numpy().astype("<u4").tobytes()) for v in column], pa.int64())

    return crc(ids)
