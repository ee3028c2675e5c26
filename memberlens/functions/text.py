"""Column expressions for reading numbers and fields out of delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (no padding, no
# exponent, no decimal point, no non-ASCII digits).
SIGNED_ASCII_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: str | Column) -> Column:
    """INT value of ``text`` when it is a signed ASCII integer within int range, else NULL."""
    c = _col(text)
    return F.when(c.rlike(SIGNED_ASCII_INTEGER), c.try_cast("int"))


def is_bad_int(text: str | Column) -> Column:
    """True when ``text`` is non-empty but not a signed ASCII integer within int range."""
    c = _col(text)
    return c.isNotNull() & (c != "") & strict_int(c).isNull()


def count_char(text: str | Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``, without building arrays."""
    c = _col(text)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
