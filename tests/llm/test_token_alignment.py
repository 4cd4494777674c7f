"""Token alignment against pairwise comparison of byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from snaptrail.llm import byte_bpe, token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def expected(texts, files):
    """Ids from the libraries, links by comparing every two tokens of a text."""
    table = byte_bpe.token_bytes(files[0])
    a_model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [table[i] for i in a], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum(list(map(len, a_bytes))), np.cumsum(list(map(len, b_bytes)))
        links = [(i, a[x]) for y, i in enumerate(b) for x in np.flatnonzero((a_ends > b_ends[y] - len(b_bytes[y])) & (a_ends - list(map(len, a_bytes)) < b_ends[y]))]
        cuts, groups = sorted({*a_ends} & {*b_ends}), []
        for start, end in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
        found.append((a, b, links, groups))
    counts = Counter(link for f in found if f for link in f[2])
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        len(f[0]), len(f[1]), len(f[3]), len(f[2]), sum(counts[x] == most[x[0]] for x in f[2]), sum(counts[x] for x in f[2]),
        hashlib.sha256(";".join(f[3]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("head,stretch,tries", [(500_000, 1_024, 64), (20, 8, 3), (0, 1, 1)])
def test_alignment_equals_brute_force(spark, docs, texts, files, monkeypatch, head, stretch, tries):
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    monkeypatch.setattr(token_alignment, "TRIES", tries)
    more = ["a▁b", "tabs\tand  double spaces ", "<s> <|endoftext|> <0x41>", "中文字", "é", " lead", "\x00"]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id bigint, text string"))
    known = rows.collect()
    want = Counter((r["doc_id"], *x) for r, x in zip(known, expected([r["text"] for r in known], files), strict=True))
    assert Counter(map(tuple, token_alignment.align_tokenizers(rows, *files, head=head).collect())) == want


def test_long_runs_of_white_space(files):
    by = byte_bpe.token_bytes(files[0])
    for text in (" " * 3_000_000, "a" + "\n" * 1_500_000 + "b" + " \n" * 6_000 + "c ", "x" + " " * 20_000 + "y"):
        ids = byte_bpe.encode_text(text, files[0])
        assert b"".join(by[i] for i in ids.tolist()) == text.encode()
        if len(text) < 50_000:
            assert ids.tolist() == byte_bpe.encoding(files[0]).encode_ordinary(text)


def test_empty_table(empty, files):
    assert token_alignment.align_tokenizers(empty, *files).count() == 0
