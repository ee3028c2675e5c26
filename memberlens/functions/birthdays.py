"""Column expressions over birth dates held as ``yyyy-MM-dd`` text.

The month-day key is plain text slicing with no date check, as birthday
reports group by the day as written. Ages are whole 365.25-day years, which
is ``days * 4 / 1461`` truncated toward zero (see :func:`age_on`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day at the start of the text, followed by its end, a space or 'T'.
BIRTH_DATE_PREFIX = r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]|\z)"

# Days in four years of the Gregorian calendar: age = days * 4 div 1461.
DAYS_PER_FOUR_YEARS = 1461

DEFAULT_HORIZON_MONTHS = 11


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_day(birth_date: str | Column) -> Column:
    """Second and third ``-``-separated parts joined by ``-``; NULL with fewer parts.

    Empty parts are kept, so ``2001-02-`` gives ``02-`` and ``2001-2-3`` gives ``2-3``.
    """
    parts = F.split(_col(birth_date), "-", -1)
    return F.when(
        F.size(parts) >= 3,
        F.concat(F.get(parts, 1), F.lit("-"), F.get(parts, 2)),
    )


def parse_birth_date(birth_date: str | Column) -> Column:
    """The calendar date that ``birth_date`` names, or NULL.

    Valid text starts with four ASCII digits, ``-``, one or two digits, ``-``,
    one or two digits, then ends or continues after a space or ``T``; the
    three numbers must name a real date. Leading spaces make it invalid.
    """
    # One regex pass: text that does not match extracts as '' and parses to NULL.
    ymd = F.regexp_extract(_col(birth_date), BIRTH_DATE_PREFIX, 1)
    return F.try_to_date(ymd, "yyyy-M-d")


def as_date(value: _dt.date | str | Column) -> Column:
    """A date literal from a ``date``, ISO text or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def age_on(born: Column, on: Column) -> Column:
    """Whole 365.25-day years from ``born`` to ``on``, truncated toward zero, as INT.

    ``days * 4 / 1461`` is computed in double precision and truncated by the
    cast; for any day count a date can produce the quotient is exact enough
    that truncation equals integer division toward zero.
    """
    days4 = F.datediff(on, born).cast("long") * 4
    return (days4 / F.lit(DAYS_PER_FOUR_YEARS)).cast("int")


def horizon_date(as_of: Column, months: int = DEFAULT_HORIZON_MONTHS) -> Column:
    """``as_of`` plus ``months``, snapped to the target month's end when needed.

    The same day of the month is kept when it exists; otherwise, or when
    ``as_of`` is the last day of its month, the target month's last day is used.
    """
    shifted = F.add_months(as_of, months)
    return F.when(as_of == F.last_day(as_of), F.last_day(shifted)).otherwise(shifted)
