"""Header and cell cleaning expressions for spreadsheet exports."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the sheet reader treats as a missing value (the pandas
# default ``na_values`` list). A single space is not missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Outer white space as Python's str.strip sees it: Unicode white space plus
# the information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"
# Anything that is not a letter of any script, a number or the underscore.
_NON_WORD = r"[^\p{L}\p{N}_]"


def normalize_header(header: Column) -> Column:
    """Header text to column name: trim, lowercase, newline to space, space to
    ``_``, then delete every character that is not a letter, digit or ``_``.
    Runs of ``_`` are kept; a null header gives the empty name."""
    h = F.coalesce(header, F.lit(""))
    h = F.regexp_replace(h, _OUTER_WS, "")
    h = F.lower(h)
    h = F.regexp_replace(h, "\n", " ")
    h = F.regexp_replace(h, " ", "_")
    return F.regexp_replace(h, _NON_WORD, "")


def normalize_header_py(header: str | None) -> str:
    """Python twin of :func:`normalize_header`, for driver-side checks of a
    single header row (for example a CSV file's first line)."""
    h = (header or "").strip().lower().replace("\n", " ").replace(" ", "_")
    return "".join(ch for ch in h if ch == "_" or unicodedata.category(ch)[0] in "LN")


def is_missing(cell: Column, tokens=MISSING_TOKENS) -> Column:
    """True for a null cell or one whose exact text is a missing token."""
    return cell.isNull() | cell.isin(list(tokens))


def clean_cell(cell: Column, tokens=MISSING_TOKENS) -> Column:
    """Null for a missing cell, otherwise the exact text."""
    return F.when(is_missing(cell, tokens), F.lit(None).cast("string")).otherwise(cell)


def collapse_case_space(value: Column) -> Column:
    """Lowercase and strip outer (Unicode) white space, to spot cosmetic edits."""
    return F.lower(F.regexp_replace(value, _OUTER_WS, ""))


__all__ = [
    "MISSING_TOKENS", "normalize_header", "normalize_header_py", "is_missing",
    "clean_cell", "collapse_case_space",
]
