"""Language identification by compression.

Each language has a zstandard dictionary of raw text in it. A text is compressed
with every dictionary, and the language whose dictionary makes it smallest wins.
It is compressed in short pieces, so that it can't serve as its own dictionary.
Where the runner-up is nearly as good, the prediction is marked as uncertain.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 6
# Bytes that are compressed at a time.
PIECE = 1_024
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words, joined by blanks."""
    return NO_LETTERS.sub(" ", text.lower()).encode()


def language_samples(docs: DataFrame, rows: int = 100, longest: int = 2_000) -> dict[str, bytes]:
    """Raw dictionary content for each non-null ``lang`` of ``docs``: the whole texts of at most
    ``rows`` documents of at most ``longest`` characters (200 kB a language, mostly half of it).

    Documents are picked by a hash of their ids, so that the choice is the same in
    every run. Rows without text are left out."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest))
    n = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not n:
        return {}
    # First a hash threshold for about three times as many rows, then the least hashes.
    share = F.element_at(F.create_map(*[F.lit(x) for lang, c in n.items() for x in (lang, min(1.0, 3 * rows / c))]), F.col("lang"))
    order = F.xxhash64("doc_id")
    picked = labelled.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000) \
        .select("lang", order.alias("order"), F.col("text").alias("part")) \
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part"))).where(F.col("n") <= rows)
    parts: dict[str, dict[str, None]] = {}
    for r in picked.orderBy("lang", "n").collect():
        parts.setdefault(r["lang"], {})[r["part"]] = None
    return {lang: letters(" ".join(p)) for lang, p in parts.items()}


@cache
def compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in samples:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)))
    return made


def classify(text: str | None, by: list[tuple[str, zstandard.ZstdCompressor]], margin: float) -> tuple[str, float, bool]:
    """Language, score and whether the margin is wide enough. The score is the share of
    the other language's size that the best one saves, on a scale where ``margin`` is 0.5."""
    if not by or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    data = letters(text)
    parts = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in by)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    saved = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], saved / (saved + margin), saved >= margin


def language(text: Column, samples: dict[str, bytes], margin: float = 0.02) -> Column:
    """``struct<lang, score, certain>`` of a text column: "und" with score 0 for null texts and
    texts without a letter. Ties go to the language first in the alphabet and are not certain."""
    fixed = tuple(sorted(samples.items()))

    @F.arrow_udf("struct<lang:string,score:double,certain:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        by = compressors(fixed)
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("certain", pa.bool_())])
        return pa.array([classify(t.as_py(), by, margin) for t in texts], kind)

    return predict(text)
