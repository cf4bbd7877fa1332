"""Text normalisation as Column expressions.

The scorer compares strings after folding away differences that carry no meaning
for the task: letter case, the kind of quote or dash, and ``ё`` against ``е``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Double quotes folded to '"', single quotes folded to "'", and dashes folded to '-'.
DOUBLE_QUOTES = "«»“”„"
SINGLE_QUOTES = "’`"
DASHES = "‐−‒–—―"
# Characters trimmed from both ends (never other white space).
TRIM_CHARS = " \t\r\n"
BOM = "﻿"

# Spaces removed around punctuation by the full form, one pass each, in this order.
PUNCT_SPACE_FIXES = ((" ,", ","), (" .", "."), (" -", "-"), ("- ", "-"), ("( ", "("), (" )", ")"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_chars(c) -> Column:
    """Lower-case and fold quotes, dashes and ``ё``; no trimming."""
    src = DOUBLE_QUOTES + SINGLE_QUOTES + "ё" + DASHES
    dst = '"' * len(DOUBLE_QUOTES) + "'" * len(SINGLE_QUOTES) + "е" + "-" * len(DASHES)
    return F.translate(F.lower(_col(c)), src, dst)


def safe_normalize(c) -> Column:
    """Safe form: lower-case, trim space/tab/CR/LF at both ends, fold quotes, dashes, ``ё``."""
    return fold_chars(F.btrim(F.lower(_col(c)), F.lit(TRIM_CHARS)))


def full_normalize(c) -> Column:
    """Full form: the safe form, then drop spaces next to punctuation, one pass each."""
    out = safe_normalize(c)
    for search, repl in PUNCT_SPACE_FIXES:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def light_normalize(c) -> Column:
    """Gold fact values: lower-case, trim, ``ё`` to ``е`` only."""
    return F.translate(F.btrim(F.lower(_col(c)), F.lit(TRIM_CHARS)), "ё", "е")


def clean_document_text(c) -> Column:
    """Raw file text as offsets see it: leading BOM removed and CRLF turned into LF."""
    return F.replace(F.regexp_replace(_col(c), "^﻿", ""), F.lit("\r\n"), F.lit("\n"))


def document_text(c) -> Column:
    """Normalised document text: cleaned, folded, right-trimmed only (offsets stay valid)."""
    return fold_chars(F.rtrim(F.lower(clean_document_text(c)), F.lit(TRIM_CHARS)))


def strip_line(c) -> Column:
    """A submitted line without a leading BOM and trailing CR, LF, space and tab."""
    return F.rtrim(F.regexp_replace(_col(c), "^﻿", ""), F.lit(TRIM_CHARS))


def strip_trailing_digits(c) -> Column:
    return F.regexp_replace(_col(c), "[0-9]+$", "")
