"""Exact duplicates, told apart by integer names instead of hashes.

Each text is cut into blocks of one size. Equal blocks get the same integer, the
number of the first of them. Then adjacent pairs of names are named in the same
way, again and again, until each document has a single name. Two documents of
equally many blocks have the same name if and only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.sources.store import stored

# White space to be replaced; a single space is right as it is.
SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Characters of a block.
BLOCK = 8_192
# A group with more than one of this many rows is large; there can't be more large groups than that.
LARGE = 1_000


def with_group(rows: DataFrame, keys: list[str], *values: Column) -> DataFrame:
    """``rows`` with aggregates of all rows that are equal in ``keys``, which are never null.

    Aggregates are combined before the shuffle. Rows of large groups then get theirs by a
    broadcast of ``LARGE`` groups at most, so that none of these ends up in one task."""
    total = rows.count()
    groups = rows.groupBy(*keys).agg(*values, F.count(F.lit(1)).alias("group_size"))
    large = F.broadcast(groups.where(F.col("group_size") * LARGE > total))
    return rows.join(large, keys).unionByName(rows.join(large.select(*keys), keys, "left_anti").join(groups, keys))


def named_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the least ``at`` of all rows with the same ``block`` as its ``name``.

    Blocks are sorted and each takes the name of the first of its kind, which moves every
    text once. Hashes only tell beforehand which blocks are too frequent for that."""
    mark = F.xxhash64("block")
    counts = blocks.groupBy(mark.alias("mark")).agg(F.count(F.lit(1)).alias("n"))
    total = blocks.count()
    frequent = mark.isin([r["mark"] for r in counts.where(F.col("n") * LARGE > total).collect()])
    first = F.first("at").over(Window.partitionBy("block").orderBy("at"))
    return blocks.where(~frequent).withColumn("name", first).drop("block").unionByName(
        with_group(blocks.where(frequent), ["block"], F.min("at").alias("name")).drop("block", "group_size"))


def named_texts(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``[row, doc, width, name]``: a row for each row of ``[doc_id, text]``.

    ``row`` numbers them, ``doc`` holds ``doc_id`` and ``sha256``. Texts are equal, white
    space apart, if ``width`` (their number of blocks) and ``name`` are."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    parts = docs.select("doc_id", text.alias("text")).select(
        F.struct("doc_id", F.sha2("text", 256).alias("sha256")).alias("doc"),
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)).alias("blocks"))
    # Numbers are fixed once they are written. Blocks of a row follow each other.
    blocks = stored(parts.select("doc", F.greatest(F.size("blocks"), F.lit(1)).alias("width"), F.posexplode_outer("blocks").alias("k", "block"))
                    .select("doc", "width", F.coalesce("k", F.lit(0)).alias("k"), F.coalesce("block", F.lit("")).alias("block"),
                            F.monotonically_increasing_id().alias("at")), "blocks")
    units = stored(named_blocks(blocks).select((F.col("at") - F.col("k")).alias("row"), "doc", "width", "k", "name"), "block-names")
    found = units.where("width = 1").drop("k")
    widest, span = units.agg(F.max("width")).first()[0] or 1, 1
    units = units.where("width > 1")
    while span < widest:
        span *= 2
        side = lambda odd: F.max(F.when(F.col("k") % 2 == odd, F.col("name")))
        pairs = units.groupBy("row", "width", F.floor(F.col("k") / 2).cast("int").alias("half")) \
            .agg(F.any_value("doc").alias("doc"), side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")) \
            .withColumnRenamed("half", "k").withColumn("at", F.col("row") + F.col("k") * span)
        units = stored(with_group(stored(pairs, "pairs"), ["left", "right"], F.min("at").alias("name")).select("row", "doc", "width", "k", "name"), "pair-names")
        alone = F.col("width") <= span
        found = found.unionByName(units.where(alone).drop("k"))
        units = units.where(~alone)
    return found


def find_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``[doc_id, keep_id, group_size, kept, text_sha256]`` for every row of ``docs``.

    Texts are equal if they are identical once each run of ASCII white space is a single
    space; a null text equals an empty one. Of equal texts one row stays: that of the
    smallest ``doc_id``, one without id only if none has any, and only one of several with
    the same id. The hash is that of the text with single spaces. Other columns are ignored."""
    texts = stored(named_texts(docs.select("doc_id", "text"), block), "named-texts")
    keep = F.min(F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("doc_id"), "row")).alias("keep")
    return with_group(texts, ["width", "name"], keep).select(
        "doc.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("doc.sha256").alias("text_sha256"))
