"""Strict, never-failing parsing of feed text.

Feeds print dates and numbers as text.  A load must not fail on one bad
line, so every parser here returns NULL for text it cannot read instead of
raising (Spark's ANSI casts would raise).  All of them are built-in
expressions and stay inside whole-stage code generation: a pattern check
decides readability, and a plain cast (which ignores outer white space and
rejects impossible dates such as 2023-02-30) does the conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date printed as four, two and two digits: 2024-01-02.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal with optional minus and optional fraction, outer white
# space allowed: "-12", " 10.50 ".  Thousands commas, exponents, NaN and
# missing-value tokens do not match.
DECIMAL_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """DATE for text that is exactly yyyy-MM-dd and a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_readable_decimal(c) -> Column:
    """True when the text, trimmed of outer white space, is a plain decimal."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(c) -> Column:
    """DOUBLE for plain decimal text (outer white space ignored), else NULL.

    ``10.50`` and ``10.5`` give the same value.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_missing(c) -> Column:
    """History stores a missing value as NULL, NaN or 0.0."""
    c = _col(c)
    return c.isNull() | F.isnan(c) | (c == F.lit(0.0))


def without_missing(c) -> Column:
    """The value, with NULL in place of every form of a missing one."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def csv_fields(line) -> Column:
    """The fields of one CSV line as an array of text.

    Double quotes around a field are not part of it, a doubled quote inside
    them stands for one, and commas inside them do not split it.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(r',((?:"[^"]*+")++|[^,]*+)'), F.lit(1))
    inner = lambda f: F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), inner(f)).otherwise(f))
