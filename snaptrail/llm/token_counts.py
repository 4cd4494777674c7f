"""Token counts of whole documents, with a shortcut for words that are one token.

Before the job runs, every entry of the vocabulary that ends a word is encoded
alone. Those that give exactly one token are proven to count as one wherever
they stand between blanks. Only other words go through the merges, and how many
tokens they gave is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders

from snaptrail.llm.words import WordTokenizer

# Words whose counts a Python process remembers (about 100 bytes each).
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer, word_end: str = "</w>") -> list[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    text = decoders.ByteLevel()
    words = [text.decode([t.removesuffix(word_end)]) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(word_end)]
    words = [w for w in words if w.isprintable() and " " not in w and w]
    found = tokenizer.encode_batch(words, add_special_tokens=False)
    return sorted(w for w, e in zip(words, found, strict=True) if len(e.ids) == 1)


class Counts(dict):
    """Tokens of a string without blanks; unknown ones are encoded when first asked for."""

    def __init__(self, model: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self[""] = 0
        self.tokenizer = WordTokenizer(model)

    def __missing__(self, word: str) -> int:
        parts, found = self.tokenizer.read(word)
        n = sum(map(self.__getitem__, parts)) if parts else len(found)
        if len(self) < REMEMBERED:
            self[word] = n
        return n


@cache
def counts(model: str, whole: tuple[str, ...]) -> Counts:
    return Counts(model, list(whole))


def count_tokens(docs: DataFrame, model: str, limit: int = 2_048) -> DataFrame:
    """``[doc_id, n_bytes, n_tokens, over_limit]`` for every whole ``text`` of ``docs``.

    ``model``: as ``WordTokenizer`` takes it. Null and empty texts have no tokens. There
    is a row for each row, also for null or repeated ids; other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast((model, tuple(whole_tokens(Tokenizer.from_str(model)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counts(*sent.value).__getitem__
        for b in batches:
            size, n = [], []
            for value in b.column("text"):
                text = value.as_py() or ""
                size.append(len(text.encode()))
                n.append(sum(map(tokens, text.replace("\n", " ").split(" "))))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(size, pa.int64()), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes bigint, n_tokens bigint, over_limit boolean")
