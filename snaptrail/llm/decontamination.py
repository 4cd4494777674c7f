"""Benchmark items that stand in documents, word for word or with a few edits.

An item of m characters may be up to ``error_rate * m`` edits away. Cut into one
piece more than that, at least one piece must stand in the document unchanged.
An automaton finds the pieces of all items in one pass over a text, and each hit
is verified on the stretch around it with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with one blank for each run of white space."""
    return " ".join((text or "").lower().split())


def cut(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, with their places."""
    ends = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def distance(item: str, text: str) -> int:
    """Edits between ``item`` and the stretch of ``text`` that is most like it."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less = full, 0
    score = best = len(item)
    for c in text:
        eq = masks.get(c, 0)
        diagonal = (((eq & more) + more) ^ more) | eq | less
        up, down = less | ~(diagonal | more) & full, more & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | ~(diagonal | up) & full, up & diagonal
    return best


class Items:
    """A block of items, ready to be found."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items = [(key, text, int(len(text) * error_rate)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, errors) in enumerate(self.items):
            for at, piece in cut(text, errors):
                places.setdefault(piece, []).append((k, at))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def found_in(self, text: str) -> list[tuple[object, int]]:
        """Key and distance of each item within its error budget."""
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.pieces.iter(text):
            for k, at in places:
                starts.setdefault(k, set()).add(end + 1 - length - at)
        return [(self.items[k][0], d) for k, s in sorted(starts.items()) if (d := self.verified(k, sorted(s), text)) is not None]

    def verified(self, k: int, starts: list[int], text: str) -> int | None:
        _, item, errors = self.items[k]
        if any(text.startswith(item, s) for s in starts if s >= 0):
            return 0
        best, i = errors + 1, 0
        while i < len(starts):  # starts within the budget of one another share a stretch
            first = last = starts[i]
            while i < len(starts) and starts[i] <= last + errors:
                last = starts[i]
                i += 1
            best = min(best, distance(item, text[max(0, first - errors):last + len(item) + errors]))
        return best if best <= errors else None


def blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about ``size`` characters, fetched one partition at a time."""
    block, chars = [], 0
    for key, text in benchmark.select("item_id", "text").toLocalIterator():
        if text := plain(text):
            block.append((key, text))
            chars += len(text)
        if chars >= size:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``[doc_id, item_id, distance]``: items that stand in a document's ``text`` with at most
    ``error_rate`` edits for each of their characters. Letter case and white space don't count.

    Null and empty texts and items match nothing. Repeated rows of either table give
    repeated rows; other columns are ignored. Each block of items is one pass over
    the documents, so memory doesn't grow with the benchmark."""
    key, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    kind = f"doc_id {key}, item_id {item}, distance int"
    spark = docs.sparkSession

    def search(block: list[tuple[object, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(sent.value, error_rate)
            for b in batches:
                rows, keys, distances = [], [], []
                for i, text in enumerate(b.column("text")):
                    for k, d in items.found_in(plain(text.as_py())):
                        rows.append(i)
                        keys.append(k)
                        distances.append(d)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(keys, item_type), pa.array(distances, pa.int32())],
                    ["doc_id", "item_id", "distance"])

        return docs.select("doc_id", "text").mapInArrow(find, kind)

    item_type = pa.string() if item == "string" else pa.int32() if item == "int" else pa.int64()
    return reduce(DataFrame.unionByName, map(search, blocks(benchmark, block_chars)), spark.createDataFrame([], kind))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, as ``find_benchmark_items`` finds them."""
    for block in blocks(benchmark, block_chars):
        docs = docs.where(~holds_any(docs.sparkSession, block, error_rate)(F.col("text")))
    return docs


def holds_any(spark: SparkSession, block: list[tuple[object, str]], error_rate: float) -> Callable[[Column], Column]:
    sent = spark.sparkContext.broadcast(block)
    made: list[Items] = []

    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Items(sent.value, error_rate))
        return pa.array([bool(made[0].found_in(plain(t.as_py()))) for t in texts], pa.bool_())

    return holds
