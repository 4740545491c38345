"""Lenient parsers for cell text, as column expressions.

Every parser is total: text that does not match gives null (or the stated
default) instead of an error, so one bad cell never fails a file.  Numeric
text is checked with a regular expression before casting because Spark's
casts also accept forms such as ``1d``, ``5f``, ``nan`` and ``inf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import col_, strip_ws

# Timestamp layouts of form exports, tried in this order.  Each layout is
# guarded by a pattern so that a two-digit year never matches a four-digit
# layout.  Values without an offset are UTC; an offset is converted.
TIMESTAMP_LAYOUTS = [
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$", "M/d/yyyy H:mm[:ss]"),
    (r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}(:\d{2})?$", "M/d/yy H:mm[:ss]"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$", "yyyy-MM-dd HH:mm[:ss][.SSSSSS]"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$",
     "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX]"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]

# A plain decimal: optional sign, digits with an optional fraction, or a
# fraction alone.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse export timestamp text to a UTC timestamp truncated to seconds."""
    s = strip_ws(c)
    expr = None
    for pattern, layout in TIMESTAMP_LAYOUTS:
        parsed = F.try_to_timestamp(s, F.lit(layout))
        expr = (F.when(s.rlike(pattern), parsed) if expr is None
                else expr.when(s.rlike(pattern), parsed))
    return F.date_trunc("second", expr.otherwise(F.lit(None).cast("timestamp"))).cast("timestamp")


def round2_half_even_binary(x: Column) -> Column:
    """Round a double to 2 places the way the exact binary value rounds.

    ``round`` rounds the decimal text half-up (2.675 → 2.68); formatting the
    double to two places rounds its exact binary value (2.675 → 2.67), which
    is what Python's ``round`` does.
    """
    return F.translate(F.format_number(x, 2), ",", "").cast("double")


def normalize_gpa(c: Column | str) -> Column:
    """Mixed-scale GPA text to a 4.0 scale.

    Comma becomes a decimal point, ``%`` is dropped and the leading number is
    taken (a range gives its lower bound).  Values above 10 are read as a
    percentage of 100 and scaled to 4.  Text without a leading number is null.
    """
    s = F.translate(strip_ws(c), ",%", ".")
    lead = F.regexp_extract(s, r"^(\d+\.?\d*)", 1)
    v = F.when(lead != "", lead.try_cast("double"))
    scaled = F.when(v > 10, v / 100 * 4).otherwise(v)
    return round2_half_even_binary(scaled)


def parse_number(c: Column | str) -> Column:
    """Score-sheet number text to double: commas, ``%`` and spaces removed."""
    s = F.translate(strip_ws(c), ",% ", "")
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """Activity counter text to a whole number; bad, blank or missing → 0."""
    s = F.translate(strip_ws(c), ",", "")
    v = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    # A double → bigint cast truncates toward zero; overflow gives null → 0.
    return F.coalesce(v.try_cast("long"), F.lit(0).cast("long"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text (commas, ``%`` and spaces removed) is a plain decimal."""
    s = F.translate(strip_ws(c), ",% ", "")
    return s.rlike(_DECIMAL)


def parse_integer_commas(c: Column | str) -> Column:
    """Whole-number text with thousands commas to bigint; anything else null."""
    s = F.translate(strip_ws(c), ",", "")
    return F.when(s.rlike(_INTEGER), s.try_cast("long"))


def parse_plain_double(c: Column | str) -> Column:
    """A trimmed plain decimal to double; anything else null."""
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def python_float_text(x: Column | str) -> Column:
    """Text of a double as Python's ``repr`` writes it; null prints ``None``.

    Spark writes 1.0E7 and 1.0E-4 where Python writes 10000000.0 and 0.0001,
    and Python switches to exponent form only below 1e-4 or from 1e16 up
    (``1e-05``, ``1.5e+16``).  The mantissa digits are the same, so the text
    is rebuilt from Spark's digits and exponent.
    """
    x = col_(x)
    s = x.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    frac_nz = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac_nz)
    ndig = F.length(digits)
    # 1e7 <= |x| < 1e16: plain notation with a ".0" or the remaining digits.
    int_part = (F.when(ndig <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig)))
                .otherwise(F.substring(digits, 1, exp + 1)))
    big_plain = F.concat(sign, int_part, F.lit("."),
                         F.when(ndig <= exp + 1, F.lit("0"))
                         .otherwise(F.substring(digits, exp + 2, 400)))
    # 1e-4 <= |x| < 1e-3: Spark writes 1.5E-4, Python 0.00015.
    small_plain = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Exponent form: mantissa without a trailing ".0", two-digit signed exponent.
    mant = F.when(frac == "0", lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_txt = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                       F.lpad(F.abs(exp).cast("string"), 2, "0"))
    sci_py = F.concat(sign, mant, F.lit("e"), exp_txt)
    rebuilt = (F.when(~s.rlike(sci), s)
               .when((exp >= 7) & (exp < 16), big_plain)
               .when(exp == -4, small_plain)
               .otherwise(sci_py))
    return F.coalesce(rebuilt, F.lit("None"))
