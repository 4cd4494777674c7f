"""Long passages that stand in a corpus more than once, found and removed byte by byte.

1. Every window of ``LENGTH`` bytes is represented by its anchor, the substring of
   ``GRAM`` bytes with the least hash. Equal windows have equal anchors, so the runs of
   windows around equal anchors are brought together, as hashes only.
2. Runs that are equal as a whole are repeated. Runs that only share their anchor
   are fetched, and compared to the byte by merging suffix orders: each shard of them
   is sorted once, as for a Burrows-Wheeler transform. The shards' orders are then
   interleaved, first by 8 bytes, and refined from there: two suffixes stay together
   as long as their beginnings and the suffixes behind these were together one
   round earlier. Each round merges rows that are sorted already. What is still
   together at ``LENGTH`` bytes is a repeated interval.
3. Where very many different runs share an anchor, such as a licence in texts of all kinds,
   their windows are dealt out anew by longer anchors. Anchors as long as the window
   leave nothing to compare, so no task ever has to hold such a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.arrow_text import raw_text, slices
from snaptrail.llm.ngram_join import factors, mixed
from snaptrail.sources.store import stored

LENGTH = 400
# Bytes of the anchors: at first, and for windows whose shorter anchor is crowded.
GRAMS = (200, 350, LENGTH)
# Different runs around one anchor that a task passes on for comparison from one batch.
CROWD = 16
# Different runs around one anchor whose bytes one task compares.
MOST_RUNS = 10_000
# Depths of the suffix orders, in bytes.
DEPTHS = (8, 16, 32, 64, 128, 256, LENGTH)
# Suffixes that are sorted as one shard.
SHARD = 200_000
# Bytes of text whose runs one task compares.
CALL_BYTES = 400_000_000
# Bytes of text that a task works on at once. Its arrays take up to 100 times as much.
SLICE = 256 << 10
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def window_runs(data: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor of ``gram`` bytes: row, first and last start in it, hash
    of the anchor, hash of all bytes of the run. ``data`` must be shorter than 2**24 bytes."""
    n, span = len(data), LENGTH - gram + 1
    if n < LENGTH:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    ones = np.ones(1, np.uint64)
    prefix = np.append(np.uint64(0), np.cumsum(factors(256)[data] * np.append(ones, np.cumprod(np.full(n - 1, STEP)))))
    back = np.append(ones, np.cumprod(np.full(n - 1, BACK)))
    grams = mixed((prefix[gram:] - prefix[:-gram]) * back[:n - gram + 1])
    # The least hash over each span of anchors: minima from the left and from the right of fixed blocks.
    # Of equal hashes the first counts, by the places in the lower bits.
    bits = np.uint64(24)
    keys = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    padded = np.append(keys, np.full(-len(keys) % span, ~np.uint64(0))).reshape(-1, span)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:n - LENGTH + 1], left[span - 1:span + n - LENGTH]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= offsets[row + 1])
    if not len(starts):
        return window_runs(data[:0], offsets, gram)
    new = np.append(True, (np.diff(anchor[starts]) != 0) | (np.diff(row[starts]) != 0))
    first, last = starts[new], starts[np.append(new[1:], True)]
    whole = mixed((prefix[last + LENGTH] - prefix[first]) * back[first] + mixed((anchor[first] - first << 32 | last - first).astype(np.uint64)))
    row = row[first]
    return row, first - offsets[row], last - offsets[row], grams[anchor[first]], whole


def sliced_runs(batch: pa.RecordBatch, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ref, first and last start and both hashes of the runs of ``[ref, base, text]``, slice by slice.
    Texts longer than a slice are cut in parts that share ``LENGTH - 1`` bytes, so every window stands in one part."""
    for rows in slices(batch, "text", SLICE):
        data, offsets = raw_text(rows.column("text"))
        ref, base = (rows.column(c).to_numpy() for c in ("ref", "base"))
        for at in range(0, len(data), SLICE):
            part = data[at:at + SLICE + LENGTH - 1]
            row, start, last, *hashes = window_runs(part, offsets if len(ref) > 1 else np.array([0, len(part)]), gram)
            yield ref[row], base[row] + at + start, base[row] + at + last, *hashes


def find_runs(texts: DataFrame, calls: int, gram: int) -> DataFrame:
    """``[ref, start, last, anchor, state]`` for the runs of ``[ref, base, text]`` whose anchor is
    repeated; ``base`` is where ``text`` starts in its document.

    State 0: the whole run is repeated. 1: it must be compared. 2: it is repeated, and
    others must be compared with it. Runs that a task reads several times are settled there,
    and one of them is sent on. Where a task reads many different runs around one anchor, they
    are marked for comparison there, and a row with n = 0 tells the others. So frequent
    passages don't pile up."""
    names = ["call", "ref", "start", "last", "anchor", "run", "n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = list(sliced_runs(b, gram))
            if not parts or not sum(len(p[0]) for p in parts):
                continue
            ref, start, last, anchor, run = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((run, anchor))
            ref, start, last, anchor, run = (x[order] for x in (ref, start, last, anchor, run))
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new = new_anchor | np.append(True, run[1:] != run[:-1])
            begins, firsts = np.flatnonzero(new), np.flatnonzero(new_anchor)
            n = np.repeat(np.diff(np.append(begins, len(ref))), np.diff(np.append(begins, len(ref))))
            crowded = np.repeat(np.add.reduceat(new.astype(np.int64), firsts) > CROWD, np.diff(np.append(firsts, len(ref))))
            call = (anchor % np.uint64(calls)).astype(np.int64)
            settled = -1 - (ref.view(np.uint64) % np.uint64(calls)).astype(np.int64)
            # Settled rows carry their state as n, and their call is negative.
            rows = [(n > 1, settled, np.zeros_like(n)), (new & crowded, settled, np.where(n > 1, 2, 1)),
                    (new & ~crowded, call, n), (new_anchor & crowded, call, np.zeros_like(n))]
            told = np.concatenate([np.full(which.sum(), k == 3) for k, (which, _, _) in enumerate(rows)])
            columns = [np.concatenate([x[which] for which, _, _ in rows]) for x in (ref, start, last, anchor.view(np.int64), run.view(np.int64))]
            columns[-1][told] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.concatenate([c[which] for which, c, _ in rows]), *columns, np.concatenate([m[which] for which, _, m in rows]))], names)

    def compare(table: pa.Table) -> pa.Table:
        call, ref, start, last, anchor, run, n = (table.column(c).to_numpy() for c in names)
        if call[0] < 0:
            return pa.table({"ref": ref, "start": start, "last": last, "anchor": anchor, "state": n.astype(np.int32)})
        order = np.lexsort((run, anchor))
        ref, start, last, anchor, run, n = (x[order] for x in (ref, start, last, anchor, run, n))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, run[1:] != run[:-1])
        begins = np.flatnonzero(new)
        total = np.repeat(np.add.reduceat(n, begins), np.diff(np.append(begins, len(n))))
        begins = np.flatnonzero(new_anchor)
        kinds = np.repeat(np.add.reduceat(new.astype(np.int64), begins), np.diff(np.append(begins, len(n))))
        whole, other = total > 1, new & (kinds > 1) & (n > 0)
        state = np.append(np.zeros(whole.sum(), np.int32), np.where(whole, 2, 1)[other].astype(np.int32))
        return pa.table({c: np.append(x[whole], x[other]) for c, x in (("ref", ref), ("start", start), ("last", last), ("anchor", anchor))} | {"state": state})

    return texts.mapInArrow(read, ", ".join(f"{c} bigint" for c in names)) \
        .groupBy("call").applyInArrow(compare, "ref bigint, start bigint, last bigint, anchor bigint, state int")


def ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dense ranks of ``keys``, which ``order`` sorts."""
    out, keys = np.empty(len(keys), np.uint32), keys[order]
    out[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]), dtype=np.uint32)
    return out


def paired(rank: np.ndarray, step: int) -> np.ndarray:
    return rank[:-step].astype(np.uint64) << np.uint64(32) | rank[step:]


def shard_order(words: np.ndarray) -> np.ndarray:
    """Order of a shard's suffixes by ``LENGTH`` bytes. ``words``: 8 bytes from each place on, also
    from those up to ``LENGTH - 8`` behind the shard."""
    rank = ranks(words, np.argsort(words, kind="stable"))
    for depth, deeper in zip(DEPTHS, DEPTHS[1:], strict=False):
        keys = paired(rank, deeper - depth)
        rank = ranks(keys, np.argsort(keys, kind="stable"))
    return np.argsort(rank, kind="stable")


def repeated_windows(data: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each place in ``data``, whether the ``LENGTH`` bytes from there on also start at two
    or more of the places marked in ``counted``."""
    n = len(data)
    padded = np.append(data, np.zeros(2 * LENGTH, np.uint8))
    words = np.zeros(n + LENGTH - 8, np.uint64)
    for k in range(8):
        words <<= np.uint64(8)
        words |= padded[k:k + len(words)]
    # Places and ranks take 4 bytes each, as one anchor may bring many runs.
    shards = [(a + shard_order(words[a:min(a + SHARD, n) + LENGTH - 8])).astype(np.uint32) for a in range(0, n, SHARD)]
    tail = np.arange(n, len(words), dtype=np.uint32)
    rows = np.concatenate(shards)
    # The places behind the end only serve as continuations.
    rank = words
    for depth, deeper in zip((0, *DEPTHS), DEPTHS, strict=False):
        keys = rank if not depth else paired(rank, deeper - depth)
        ends = tail[tail < len(keys)]
        merged = np.concatenate([rows, ends[np.argsort(keys[ends], kind="stable")]])
        merged = merged[np.argsort(keys[merged], kind="stable")]  # a merge of sorted shards
        rank = ranks(keys, merged)
    rank = rank[:n]
    return np.bincount(rank[counted], minlength=len(rank) + LENGTH)[rank] > 1


def run_pieces(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``[ref, start, state, anchor, piece]``: the bytes of each run, from its first window to the end of its last."""
    wanted = runs.groupBy("ref").agg(F.collect_list(F.struct("start", "last", "anchor", "state")).alias("runs"))
    return docs.join(wanted, "ref").select("ref", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("r")) \
        .select("ref", "r.start", "r.state", "r.anchor", F.expr("substring(data, int(r.start) + 1, int(r.last - r.start) + %d)" % LENGTH).alias("piece"))


def compared_runs(pieces: DataFrame, calls: int) -> DataFrame:
    """``[ref, start, last]``: repeated windows of the runs in state 1."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table.column("anchor").to_numpy(), kind="stable"))
        anchor, sizes = table.column("anchor").to_numpy(), pc.binary_length(table.column("piece")).to_numpy()
        # Runs around different anchors have no window in common, so each slice takes whole anchors.
        new = np.append(True, anchor[1:] != anchor[:-1])
        begins = np.maximum.accumulate(np.where(new, np.cumsum(sizes) - sizes, 0)) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(begins)) + 1), len(anchor)]
        return pa.concat_tables(compare_slice(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False))

    def compare_slice(table: pa.Table) -> pa.Table:
        pieces = [v.as_py() for v in table.column("piece")]
        ends = np.cumsum([len(p) for p in pieces])
        # Windows that reach from one piece into the next are none of the text's.
        inner = np.cumsum(np.bincount(ends - [len(p) for p in pieces], minlength=ends[-1] + 1) - np.bincount(ends - LENGTH + 1, minlength=ends[-1] + 1))[:-1] > 0
        again = repeated_windows(np.frombuffer(b"".join(pieces), np.uint8), inner)
        out: list[tuple[int, int, int]] = []
        for ref, start, state, piece, end in zip(*(table.column(c).to_pylist() for c in ("ref", "start", "state")), pieces, ends, strict=True):
            if state == 1:
                a = end - len(piece)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], again[a:end - LENGTH + 1], [0]]))).reshape(-1, 2)
                out += [(ref, start + int(x), start + int(y) - 1) for x, y in edges]
        return pa.table(dict(zip(("ref", "start", "last"), (pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ((), (), ()))), strict=True)))

    return pieces.select("ref", "start", "state", "anchor", "piece", F.pmod("anchor", F.lit(calls)).alias("call")) \
        .groupBy("call").applyInArrow(compare, "ref bigint, start bigint, last bigint")


def repeated_spans(docs: DataFrame, calls: int) -> DataFrame:
    """``[ref, start, last]``: first and last start of repeated windows in the texts of ``[ref, text]``."""
    texts, found = docs.select("ref", F.lit(0).cast("long").alias("base"), "text"), []
    for gram in GRAMS:
        runs = stored(find_runs(texts, calls, gram), "repeated-runs")
        found.append(runs.where("state = 0").select("ref", "start", "last"))
        unsure = runs.where("state > 0")
        crowded = stored(unsure.groupBy("anchor").count().where(F.col("count") > MOST_RUNS).select("anchor"), "crowded-anchors")
        if crowded.isEmpty():
            found.append(compared_runs(run_pieces(docs, unsure), 8 * calls))
            break
        found.append(compared_runs(run_pieces(docs, unsure.join(crowded, "anchor", "left_anti")), 8 * calls))
        texts = run_pieces(docs, unsure.join(crowded, "anchor", "left_semi")).select("ref", F.col("start").alias("base"), F.col("piece").alias("text"))
    return reduce(DataFrame.unionByName, found)


def kept_bytes(text: Column, spans: Column) -> Column:
    """``struct<kept binary, n_removed bigint, n_spans bigint>``: a text without the bytes of its
    spans, structs of first and last start of repeated windows."""
    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, windows in zip(texts, found, strict=True):
            data, parts, at, n = (text.as_py() or "").encode(), [], 0, 0
            end = -1
            for w in sorted((w["start"], w["last"]) for w in windows.as_py() or ()):
                if w[0] > end:
                    parts.append(data[at:w[0]])
                    n += 1
                end = at = max(end, w[1] + LENGTH)
            kept = b"".join([*parts, data[at:]])
            out.append((kept, len(data) - len(kept), n))
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return keep(text, spans)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``[doc_id, n_bytes, n_removed, n_spans, kept]``: each ``text`` as UTF-8 without the bytes that
    belong to a string of ``LENGTH`` bytes that also starts anywhere else in the corpus.

    All copies go, the first one included, and overlaps count. Null and short texts
    stay as they are, null as empty. Repeated rows are copies of one another; other
    columns are ignored. ``kept`` need not be valid UTF-8 where a cut splits a character."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("ref"))
    calls = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CALL_BYTES * 8 + 8)
    long = docs.where(F.octet_length("text") >= LENGTH).select("ref", "text")
    spans = repeated_spans(long, calls) \
        .groupBy("ref").agg(F.collect_set(F.struct("start", "last")).alias("spans"))
    return docs.join(spans, "ref", "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), kept_bytes(F.col("text"), F.col("spans")).alias("x")) \
        .select("doc_id", "n_bytes", "x.n_removed", "x.n_spans", "x.kept")
