"""Text cleaning as column expressions.

Exports arrive with padded cells, non-breaking spaces, tabs and spreadsheet
null tokens.  Spark's ``trim`` only removes ASCII spaces, so the helpers here
strip the full set of Unicode white-space characters instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: ASCII white space, the
# information separators U+001C–U+001F, NEL, NBSP and the Unicode space
# separators, line and paragraph separators.
WHITE_SPACE = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same characters, each for itself.
_EACH_WS = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE_SPACE}]", c, re.ASCII))

# Cell texts that spreadsheet exports use for "no value".
NULL_TOKENS = ["N/A", "NA", "n/a", "NULL", "null", "None", "nan", "NaN", "#N/A", "<NA>"]

# Length caps used by the Silver tables.
TEXT_CAP = 10_000
ID_CAP = 500
LABEL_CAP = 200
FLAG_CAP = 10
RAW_ROW_CAP = 100_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    Trimming looks at the ends of a text only; a pattern would be tried at each character.
    """
    return F.btrim(col_(c), F.lit(_EACH_WS))


def clean_header(c: Column | str) -> Column:
    """Header text with U+00A0 turned into a space and outer white space removed."""
    return strip_ws(F.regexp_replace(col_(c), "\u00a0", " "))


def is_missing(stripped: Column) -> Column:
    """True when an already stripped cell is null, empty or a null token."""
    return stripped.isNull() | (stripped == "") | stripped.isin(NULL_TOKENS)


def clean_cell(c: Column | str) -> Column:
    """Stripped cell; blank and null tokens become null."""
    s = strip_ws(c)
    return F.when(is_missing(s), F.lit(None).cast("string")).otherwise(s)


def clean_text(c: Column | str, cap: int = TEXT_CAP) -> Column:
    """Stripped cell, blank and null tokens to null, cut to ``cap`` characters."""
    return F.substring(clean_cell(c), 1, cap)


def blank_to_null(c: Column | str) -> Column:
    """Stripped cell where only the empty string becomes null (tokens are kept)."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def cut(c: Column, cap: int) -> Column:
    return F.substring(c, 1, cap)
