"""Column expressions that derive grouping keys from dotted-quad IPv4 text.

All keys are built from native Spark expressions so they stay inside
whole-stage code generation; no Python runs per row.

An address is *well formed* when the whole string is four groups of one to
three ASCII digits joined by dots. Nothing may precede or follow it: no
padding, no line break, no port. ``\\A`` and ``\\z`` anchor the pattern,
because ``$`` would also accept a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four groups of one to three ASCII digits, anchored at both ends of the text.
WELL_FORMED_IPV4 = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# First octets of class C networks (192.0.0.0 to 223.255.255.255).
CLASS_C_FIRST_OCTET_MIN = 192
CLASS_C_FIRST_OCTET_MAX = 223


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_ipv4(ip: str | Column) -> Column:
    """True when ``ip`` is four dot-joined groups of 1-3 ASCII digits; NULL for NULL."""
    return _col(ip).rlike(WELL_FORMED_IPV4)


def _octet(ip: str | Column, index: int) -> Column:
    # try_cast: common subexpression elimination may evaluate this ahead of the
    # well-formedness guard, where a plain cast would fail on malformed text.
    return F.get(F.split(_col(ip), r"\."), F.lit(index)).try_cast("int")


def class_c_octet(ip: str | Column) -> Column:
    """First octet of a well-formed address when it lies in 192..223, else NULL.

    Only the first group is range-checked: ``192.300.1.1`` gives 192.
    """
    first = _octet(ip, 0)
    return F.when(
        is_well_formed_ipv4(ip)
        & first.between(CLASS_C_FIRST_OCTET_MIN, CLASS_C_FIRST_OCTET_MAX),
        first,
    )


def prefix24_code(ip: str | Column) -> Column:
    """The /24 network of a well-formed address as the integer ``a*65536 + b*256 + c``.

    NULL when the address is not well formed or one of its first three groups
    exceeds 255; the fourth group is not range-checked. The integer form is a
    compact join and grouping key with at most 2^24 distinct values.
    """
    a, b, c = _octet(ip, 0), _octet(ip, 1), _octet(ip, 2)
    return F.when(
        is_well_formed_ipv4(ip) & (a <= 255) & (b <= 255) & (c <= 255),
        a * 65536 + b * 256 + c,
    )


def prefix24_from_code(code: str | Column) -> Column:
    """Render a :func:`prefix24_code` as ``a.b.c`` text without leading zeros."""
    code = _col(code)
    return F.concat_ws(
        ".",
        F.shiftright(code, 16).cast("string"),
        (F.shiftright(code, 8) % 256).cast("string"),
        (code % 256).cast("string"),
    )


def prefix24(ip: str | Column) -> Column:
    """Normalised ``a.b.c`` network of an address: ``192.000.002.9`` gives ``192.0.2``."""
    code = prefix24_code(ip)
    return F.when(code.isNotNull(), prefix24_from_code(code))
