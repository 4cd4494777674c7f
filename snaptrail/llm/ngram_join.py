"""Near-duplicate documents: all pairs whose sets of word n-grams are similar enough.

1. Documents with equal sets form a class, which counts once from there on.
2. A class can only have a partner if enough of its n-grams stand in other classes
   too. N-grams are dealt out by hash range to find those; most classes end here.
3. The others are split into blocks: two similar sets share at least one of their
   rarest n-grams, so classes that share none, even through others, part company.
4. In a block, n-grams are hashed into groups and each set becomes a point of group
   counts in an R-tree. The sum of coordinate minima bounds the overlap of a set with
   all sets below a node. Pairs that survive are verified on the sets themselves.
   Sets that links have reached leave the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.arrow_text import lists, raw_text, slices
from snaptrail.operators.components import connected_components
from snaptrail.sources.store import stored

N = 5
# Two sets are linked if 100 * |A & B| >= PERCENT * |A | B|.
PERCENT = 75
# N-grams that one task compares by hash at a time.
RANGE_SIZE = 2_000_000
# Bytes of text whose n-grams are built at once; they take some thirty times as much memory.
TEXT_BYTES = 1 << 20
# Classes of a block that one task joins; larger blocks are dealt out to a task for each pair of parts.
BLOCK_SIZE = 20_000
GROUPS = 64
LEAF = 128
# The most frequent n-grams of a block, whose overlap is counted bit by bit.
BITS = 1024


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def factors(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def ngram_sets(column: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct word n-grams.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    text of fewer than n words has its whole sequence as its only n-gram."""
    data, offsets = raw_text(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = inside[starts]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    if not len(begins):
        return [np.zeros(0, np.uint64)] * len(column)
    lengths = np.diff(np.append(begins, len(at)))
    place = np.arange(len(at)) - np.repeat(begins, lengths)
    words = mixed(np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * factors(int(lengths.max()))[place], begins))
    edges = np.searchsorted(at[begins], offsets)
    weights = factors(2 * N)
    grams = sum((words[k:len(words) - N + 1 + k] * weights[k] for k in range(N)), np.zeros(max(len(words) - N + 1, 0), np.uint64))
    grams = mixed(grams)
    out = []
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a >= N:
            out.append(np.unique(grams[a:b - N + 1]))
        else:
            out.append(mixed((words[a:b] * weights[N:N + b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else np.zeros(0, np.uint64))
    return out


def set_id(grams: np.ndarray) -> bytes:
    """128-bit name of a set."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def document_sets(docs: DataFrame, with_grams: bool) -> DataFrame:
    """``[doc_id, set_id, n]``, and ``grams`` if asked for; texts without words have a null ``set_id``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in slices(whole, "text", TEXT_BYTES)):
            sets = ngram_sets(b.column("text"))
            columns = [b.column("doc_id"), pa.array([set_id(s) if len(s) else None for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64())]
            names = ["doc_id", "set_id", "n"]
            if with_grams:
                columns, names = [*columns, lists([s.view(np.int64) for s in sets], pa.int64())], [*names, "grams"]
            yield pa.RecordBatch.from_arrays(columns, names)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {key}, set_id binary, n bigint" + ", grams array<bigint>" * with_grams)


def short_name(name: bytes) -> int:
    """The first half of a set's name. Sets that share it by chance are only told apart later."""
    return int.from_bytes(name[:8], "big", signed=True)


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_py(), kind) for v in column]


def shared_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """``[name, shared]``: how many of a class's n-grams other classes have as well, or a few more.

    A task first compares the documents that it reads, a unit at a time. An n-gram that
    several of them have is counted there and sent on once, so frequent ones don't pile up.
    The others are packed by hash range, 32 bits each besides the range; equal ones by chance
    only let a class through. Counts return packed by unit and are added up there. There are
    never more packages than n-grams."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, b in enumerate(part for whole in batches for part in slices(whole, "text", 8 << 20)):
            sets = {short_name(set_id(s)): s for part in slices(b, "text", TEXT_BYTES) for s in ngram_sets(part.column("text")) if len(s)}
            if not sets:
                continue
            ids = np.array(list(sets), np.int64)
            owner = np.repeat(np.arange(len(ids), dtype=np.int32), [len(s) for s in sets.values()])
            grams = np.concatenate(list(sets.values()))
            sets.clear()
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            del order
            new = np.append(True, grams[1:] != grams[:-1])
            alone = new & np.append(new[1:], True)
            here = np.bincount(owner[~alone], minlength=len(ids))
            grams, owner = grams[alone | new], np.where(alone, owner, -1)[alone | new]  # -1: several documents have it, and it is counted for them
            # Range r begins at the first hash whose upper half is r / ranges of the whole or more.
            begins = ((np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)) + np.uint64(ranges - 1)) // np.uint64(ranges)
            ends = np.searchsorted(grams >> np.uint64(32), begins)
            low = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
            unit = task << 32 | number
            rows = [(-1 - unit % ranges, unit, ids[here > 0].tobytes(), here[here > 0].astype(np.int32).tobytes(), b"")]
            for r in np.flatnonzero(np.diff(ends)):
                own, value = owner[ends[r]:ends[r + 1]], low[ends[r]:ends[r + 1]]
                names, n = np.unique(own, return_counts=True)
                rows.append((int(r), unit, np.where(names < 0, 0, ids[names]).tobytes(), np.where(names < 0, -n, n).astype(np.int32).tobytes(),
                             value[np.argsort(own, kind="stable")].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["range", "unit", "ids", "counts", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        ids, counts, grams = (arrays(table.column(c), kind) for c, kind in (("ids", np.int64), ("counts", np.int32), ("grams", np.uint32)))
        sizes = [len(x) for x in ids]
        unit = np.repeat(table.column("unit").to_numpy(), sizes)
        ids, counts, grams = map(np.concatenate, (ids, counts, grams))
        if table.column("range")[0].as_py() >= 0:
            entry = np.repeat(np.arange(len(ids), dtype=np.int32), np.abs(counts))
            order = np.argsort(grams, kind="stable")
            grams, entry = grams[order], entry[order]
            begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            name = np.where(counts < 0, np.int64(-1) - unit, ids)[entry]
            several = (np.minimum.reduceat(name, begins) != np.maximum.reduceat(name, begins)) | (np.minimum.reduceat(counts[entry], begins) < 0)
            several = np.repeat(several, np.diff(np.append(begins, len(grams))))
            counts = np.where(counts < 0, 0, np.bincount(entry[several], minlength=len(ids))).astype(np.int32)
        cuts = np.cumsum(sizes)[:-1]
        found = [(i[n > 0].tobytes(), n[n > 0].tobytes()) for i, n in zip(np.split(ids, cuts), np.split(counts, cuts), strict=True)]
        return pa.table({"unit": table.column("unit"), "ids": pa.array([f[0] for f in found], pa.binary()), "counts": pa.array([f[1] for f in found], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        ids, place = np.unique(np.concatenate(arrays(table.column("ids"), np.int64)), return_inverse=True)
        total = np.bincount(place, np.concatenate(arrays(table.column("counts"), np.int32)), len(ids))
        return pa.table({"name": pa.array(ids, pa.int64()), "shared": pa.array(total.astype(np.int64))})

    return docs.select("text").mapInArrow(deal, "range bigint, unit bigint, ids binary, counts binary, grams binary") \
        .groupBy("range").applyInArrow(compare, "unit bigint, ids binary, counts binary") \
        .groupBy("unit").applyInArrow(add, "name bigint, shared bigint") \
        .groupBy("name").agg(F.max("shared").alias("shared"))


def blocks(sets: DataFrame) -> DataFrame:
    """``[set_id, block]`` for the classes of ``[set_id, n, grams]`` that share one of their rarest n-grams.

    Of a set of n, ``n - ceil(0.75 n) + 1`` n-grams are enough, in any order that holds
    for all sets: two sets that share none of these are not similar. Rare ones come first,
    so that passages which many texts have don't tie blocks together."""
    grams = sets.select("set_id", "n", F.explode("grams").alias("gram"))
    seen = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"), F.min("set_id").alias("least")).where(F.col("df") > 1)
    enough = (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1).cast("int")
    # N-grams of one class only come before all others and tie it to nothing.
    first = grams.join(seen, "gram").groupBy("set_id").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("df", "gram", "least"))).alias("common")) \
        .select("set_id", F.explode(F.slice("common", F.lit(1), F.greatest(F.lit(0), enough - (F.col("n") - F.size("common")).cast("int")))).alias("x"))
    return connected_components(first, F.col("set_id"), F.col("x.least")).select(F.col("node").alias("set_id"), F.col("component").alias("block"))


class Tree:
    """An R-tree of points, packed by halving at the median of the widest coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.nodes: list[tuple[np.ndarray, int, np.ndarray | None, int, int]] = []
        self.points, self.sizes, self.rows = points, sizes, len(rows)
        self.add(rows)

    def add(self, rows: np.ndarray) -> int:
        here = len(self.nodes)
        points = self.points[rows]
        top, least = points.max(0), int(self.sizes[rows].min())
        self.nodes.append((top, least, rows, -1, -1))
        if len(rows) > LEAF:
            widest = int(np.argmax(top - points.min(0)))
            rows = rows[np.argsort(points[:, widest], kind="stable")]
            left, right = self.add(rows[:len(rows) // 2]), self.add(rows[len(rows) // 2:])
            self.nodes[here] = (top, least, None, left, right)
        return here

    def near(self, row: int) -> np.ndarray:
        """Rows whose sets may overlap enough with that of ``row``."""
        point, size, found, todo = self.points[row], int(self.sizes[row]), [], [0]
        enough = lambda bound, other: (100 + PERCENT) * bound >= PERCENT * (size + other)
        while todo:
            top, least, rows, left, right = self.nodes[todo.pop()]
            if enough(int(np.minimum(top, point).sum()), least):
                if rows is None:
                    todo += [left, right]
                else:
                    found.append(rows[enough(np.minimum(self.points[rows], point).sum(1), self.sizes[rows])])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def common_grams(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that several sets have, set after set, and where each set's begin and end.

    They are numbered from 0 on, the most frequent first."""
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    grams = grams[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    times = np.diff(np.append(begins, len(grams)))
    rank = np.empty(len(times), np.int32)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times), dtype=np.int32)
    number = np.empty(len(grams), np.int32)
    number[order] = np.repeat(np.where(times > 1, rank, -1), times)
    kept = np.append(0, np.cumsum(number >= 0))
    return number[number >= 0], kept[np.append(0, np.cumsum([len(s) for s in sets]))]


def link(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through others.

    Follows links from set to set. Each set is compared once, and only with those not reached
    yet, so that a crowd of near copies shrinks quickly. N-grams of one set alone add to its
    size but to no overlap, and so are left out of the points. What near copies share are
    mostly the block's most frequent n-grams; these are compared as bits before all others."""
    sizes = np.array([len(s) for s in sets])
    grams, ends = common_grams(sets)
    points = np.stack([np.bincount(grams[a:b] % GROUPS, minlength=GROUPS) for a, b in zip(ends, ends[1:], strict=False)]).astype(np.int32)
    frequent = np.zeros((len(sets), BITS), bool)
    frequent[np.repeat(np.arange(len(sets), dtype=np.int32), np.diff(ends))[grams < BITS], grams[grams < BITS]] = True
    rest = np.diff(ends) - frequent.sum(1)
    bits = np.packbits(frequent, axis=1).view(np.uint64)
    del frequent
    own = np.zeros(int(grams.max(initial=0)) + 1, bool)
    root, new = np.arange(len(sets)), np.ones(len(sets), bool)
    tree = Tree(points, sizes, root.copy())
    for first in range(len(sets)):
        todo = [first] if new[first] else []
        new[first] = False
        while todo:
            i = todo.pop()
            own[grams[ends[i]:ends[i + 1]]] = True
            near = tree.near(i)
            near = near[new[near]]
            bound = np.bitwise_count(bits[near] & bits[i]).sum(1, dtype=np.int64) + np.minimum(rest[near], rest[i])
            near = near[(100 + PERCENT) * bound >= PERCENT * (sizes[near] + sizes[i])]
            for part in (near[k:k + 1_000] for k in range(0, len(near), 1_000)):
                both = np.array([np.count_nonzero(own[grams[ends[j]:ends[j + 1]]]) for j in part])
                found = part[(100 + PERCENT) * both >= PERCENT * (sizes[part] + sizes[i])]
                root[found], new[found] = first, False
                todo += found.tolist()
            own[grams[ends[i]:ends[i + 1]]] = False
            left = np.count_nonzero(new)
            if not left:
                return root
            if tree.rows > LEAF and 2 * left < tree.rows:
                tree = Tree(points, sizes, np.flatnonzero(new))
    return root


def similar_sets(sets: DataFrame) -> DataFrame:
    """``[set_id, other]``: links that join the same classes of ``[set_id, n, grams]`` as all links would."""
    block = stored(blocks(sets), "blocks")
    size = block.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    parts = F.ceil(F.col("size") / BLOCK_SIZE).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    tasks = block.join(size, "block").withColumn("parts", parts) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where((F.col("parts") <= 2) & (F.col("other") == 0) | (F.col("parts") > 2) & (F.col("other") != own)) \
        .select("set_id", F.concat_ws(":", "block", F.when(F.col("parts") > 2, F.concat_ws(":", F.least("other", own), F.greatest("other", own)))).alias("block"))
    # Small blocks share a call; a large one has it nearly for itself.
    calls = max(1, sets.agg(F.sum("n")).first()[0] or 0) // RANGE_SIZE * 4 + 8

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("set_id", "ascending")]).combine_chunks()
        ids, names = table.column("set_id").to_numpy(), table.column("block").to_numpy()
        grams = table.column("grams").chunk(0)
        ends, values = grams.offsets.to_numpy(), grams.values.to_numpy().view(np.uint64)
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
        other = np.concatenate([ids[a + link([values[ends[i]:ends[i + 1]] for i in range(a, b)])] for a, b in zip(cuts, cuts[1:], strict=False)])
        return pa.table({"set_id": ids[ids != other], "other": other[ids != other]})

    return sets.select("set_id", "grams").join(tasks, "set_id").withColumn("call", F.pmod(F.xxhash64("block"), F.lit(calls))) \
        .groupBy("call").applyInArrow(lambda t: join(t.select(["set_id", "grams", "block"])), "set_id bigint, other bigint")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``[doc_id, n_shingles, component_id]``: each document with the size of its set and the
    smallest ``doc_id`` that it reaches over links, itself included.

    Null texts and texts without words have no n-grams and are linked with nothing. Rows
    with the same id are judged by their own texts. Other columns are ignored."""
    found = stored(document_sets(docs, with_grams=False), "sets")
    classes = stored(found.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("least"), F.first("n").alias("n"), F.count(F.lit(1)).alias("rows")), "classes")
    total = classes.agg(F.sum("n")).first()[0] or 0
    name = F.conv(F.hex(F.substring("set_id", 1, 8)), 16, -10).cast("bigint")
    able = shared_counts(docs, total // RANGE_SIZE + 1).join(classes.withColumn("name", name), "name") \
        .where(100 * F.col("shared") >= PERCENT * F.col("n")).select(F.col("least").alias("doc_id"), "set_id")
    able = stored(able, "able-sets")
    texts = docs.select("doc_id", "text")
    # The join drops null ids, but a class may have no others.
    chosen = texts.join(able.select("doc_id").distinct(), "doc_id", "left_semi").unionAll(texts.where(F.col("doc_id").isNull()))
    some = document_sets(chosen, with_grams=True)
    grams = some.join(able.select("set_id"), "set_id", "left_semi").select("set_id", "n", "grams").dropDuplicates(["set_id"])
    # From here on the classes have numbers, which take half the room.
    grams = stored(grams.select(F.monotonically_increasing_id().alias("number"), "*"), "able-grams")
    links = similar_sets(grams.select(F.col("number").alias("set_id"), "n", "grams"))
    groups = connected_components(links, F.col("set_id"), F.col("other")).withColumnRenamed("node", "number") \
        .join(grams.select("number", "set_id"), "number").select("set_id", "component")
    least = classes.join(groups, "set_id").groupBy("component").agg(F.min("least").alias("least"))
    named = groups.join(least, "component").select("set_id", F.col("least").alias("component_id"))
    members = classes.join(named, "set_id", "left").select("set_id", "rows", F.coalesce("component_id", "least").alias("component_id"))
    # Copies of a text that make up over a thousandth of all rows get their group by broadcast, so that no task holds them all.
    large = F.broadcast(members.where(F.col("rows") * 1_000 > found.count()).drop("rows"))
    rest = found.join(large.select("set_id"), "set_id", "left_anti").join(members.drop("rows"), "set_id", "left")
    return found.join(large, "set_id").unionByName(rest) \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row of the smallest ``doc_id`` (null first) of each group of near
    duplicates, and one of rows that are equal in all columns."""
    key = F.struct("doc_id", F.xxhash64(*docs.columns).alias("row"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    found = stored(similar_documents(rows.select(F.col("key").alias("doc_id"), "doc.text")), "groups")
    # Only keys are compared, and of the rows only repeated ones are moved.
    gone = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key"))
    repeated = found.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("key")).count().where("count > 1").select("key")
    once = rows.join(gone.unionByName(repeated), "key", "left_anti")
    return once.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")
