"""Secrets in texts: known formats, and literals assigned to sensitive names.

Besides three fixed patterns, a small lexer reads source code and configuration:
it turns ``name = "literal"``, ``name: value``, ``"name": "value"`` and the like
into pairs, follows names that stand for an earlier literal, and scores each
literal by the names it ends up under and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# In the order in which secrets that start at one place are listed.
KINDS = ("assign", "access", "hex", "literal")

# A name, what may stand between it and the operator, and blanks before the value. Possessive
# repeats and the look behind keep the search from reading any stretch twice.
NAME = re.compile(r"""(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)["'\]]*+[ \t]*+:?[:=][=>]?[ \t]*+""", re.ASCII)
QUOTED = re.compile(r""""([^"\n]*+)"|'([^'\n]*+)'|`([^`\n]*+)`""")
UNQUOTED = re.compile(r"""[^\s"'`,;#(){}\[\]]++""")
REFERENCE = re.compile(r"\$?([A-Za-z_][\w.]*+)", re.ASCII)

# How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 0.6, "passwd": 0.6, "passphrase": 0.6, "pwd": 0.6, "secret": 0.6, "secrets": 0.6, "token": 0.5,
    "apikey": 0.6, "credential": 0.5, "credentials": 0.5, "privatekey": 0.6, "accesskey": 0.5, "auth": 0.4, "key": 0.3,
}
# Keys that are made to be shown.
PUBLIC_KEY = re.compile(r"publi(?:c|shable)[^a-z0-9]*key")
# Places in a value that words seldom have: a change of case or between letters and digits
# (other than after three small letters, as in customerName), four consonants in a row, or
# a rare letter next to a consonant.
CONSONANT = "[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]"
UNLIKE_WORDS = re.compile(
    rf"(?<=[a-z])(?<![a-z]{{3}})(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<={CONSONANT}{{4}})"
    rf"|(?<={CONSONANT})(?=[jqxzJQXZ])|(?<=[jqvzJQVZ])(?={CONSONANT})")
# Parts of values that are put where a secret belongs.
PLACEHOLDER = re.compile(r"example|changeme|your[_-]|placeholder|dummy|redacted|x{4}|\*{3}|<|\$\{|%\(", re.IGNORECASE)
# Under a name that only says "key", a literal reaches this score if it is long and unlike words.
LEAST_SCORE = 0.75


class Secret(NamedTuple):
    """``start`` and ``end`` span the match, ``value_start`` and ``value_end`` what must stay secret."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


def sensitivity(name: str) -> float:
    """The weight of the most telling part of a name such as ``dbPassword`` or ``API_KEY``."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    words = re.split(r"[^a-z0-9]+", PUBLIC_KEY.sub("", parts))
    return max(SENSITIVE.get(w, 0) for w in [*words, *map("".join, zip(words, words[1:], strict=False))])


def randomness(value: str) -> float:
    """0 to 0.5: up to 0.4 for bits of Shannon entropy in the value, full from 40 bits on,
    and 0.1 if it has 16 characters or more and doesn't consist of words."""
    bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    unlike_words = len(value) >= 16 and 5 * len(UNLIKE_WORDS.findall(value)) >= len(value)
    return 0.4 * min(1, bits / 40) + 0.1 * unlike_words


def assigned_literals(text: str) -> list[Secret]:
    """Literals that are assigned, directly or by way of other names, to a sensitive name."""
    known: dict[str, tuple[int, int]] = {}
    under: dict[tuple[int, int], float] = {}
    word_end = 0
    for name in NAME.finditer(text):
        at = name.end()
        if value := QUOTED.match(text, at):
            span = value.span(value.lastindex)
        else:
            # Names in a word such as a:b:c all have values that end with the word.
            if at >= word_end:
                word_end = value.end() if (value := UNQUOTED.match(text, at)) else at
            if at == word_end:
                continue
            ref = REFERENCE.fullmatch(text, at, word_end)
            span = known.get(ref[1], (at, word_end)) if ref else (at, word_end)
        known[name[1]] = span
        under[span] = max(under.get(span, 0), sensitivity(name[1]))
    found, done = [], 0
    for (start, end), weight in sorted(under.items()):
        # A value within one that is secret already adds nothing.
        if not weight or end <= done or end - start < 8 or PLACEHOLDER.search(text, start, end):
            continue
        value = text[start:end]
        if not re.search(r"\s", value) and weight + randomness(value) >= LEAST_SCORE:
            found.append(Secret("literal", start, end, start, end))
            done = end
    return found


def secrets_in(text: str) -> list[Secret]:
    """All secrets of a text by start, then kind. Positions count code points."""
    found = [Secret("access", *m.span(), *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [Secret("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [Secret("assign", *m.span(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += assigned_literals(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``[doc_id, secrets]``: an array of kind, start and end (exclusive) for every whole ``text``.

    Null and empty texts have none. There is a row for each row, also for null or
    repeated ids; other columns are ignored."""
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[s[:3] for s in secrets_in(t.as_py() or "")] for t in texts], kind)

    return docs.select("doc_id", spans("text").alias("secrets"))


def without_secrets(text: str, mark: str = "[REDACTED]") -> str:
    out, at = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in secrets_in(text)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(text: Column) -> Column:
    """The text with every secret value replaced by ``[REDACTED]``; null stays null."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_secrets(t) for t in (v.as_py() for v in texts)], pa.string())

    return redact(text)
