"""Birthday operators: month-day keys, ages, upcoming birthdays and day rankings.

``as_of`` is a parameter everywhere (a ``date``, ISO text or a column); the
default is ``current_date()``, which Spark fixes once per query, so every
report built into one plan shares one day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.birthdays import (
    DEFAULT_HORIZON_MONTHS,
    age_on,
    as_date,
    horizon_date,
    month_day,
    parse_birth_date,
)
from memberlens.operators.frequency import key_counts, top_k

DEFAULT_K = 3

AsOf = _dt.date | str | Column | None


def _as_of(as_of: AsOf) -> Column:
    return F.current_date() if as_of is None else as_date(as_of)


def birthday_month_day(df: DataFrame, *, birth_date: str = "birth_date", out: str = "month_day") -> DataFrame:
    """Append ``month_day``: the date's second and third ``-`` parts as written."""
    return df.withColumn(out, month_day(birth_date))


def age_at_date(df: DataFrame, as_of: AsOf = None, *, birth_date: str = "birth_date", out: str = "age") -> DataFrame:
    """Append ``age``: whole 365.25-day years from birth to ``as_of``; NULL for invalid dates."""
    return df.withColumn(out, age_on(parse_birth_date(birth_date), _as_of(as_of)))


def upcoming_birthday_rows(df: DataFrame, as_of: AsOf = None, *, months: int = DEFAULT_HORIZON_MONTHS,
                           birth_date: str = "birth_date", id_col: str = "id") -> DataFrame:
    """Unsorted ``(id, birth_date, month_day)`` of people whose age changes by the horizon.

    The age is compared at ``as_of`` and at ``as_of + months`` (snapped to the
    month end, see :func:`memberlens.functions.birthdays.horizon_date`); rows
    with a NULL age are dropped. This is a filter and projection only: it keeps
    the input's partitioning and adds no shuffle.
    """
    day = _as_of(as_of)
    born = parse_birth_date(birth_date)
    changes = age_on(born, horizon_date(day, months)) != age_on(born, day)
    return df.where(changes).select(id_col, birth_date, month_day(birth_date).alias("month_day"))


def upcoming_birthdays(df: DataFrame, as_of: AsOf = None, *, months: int = DEFAULT_HORIZON_MONTHS,
                       birth_date: str = "birth_date", id_col: str = "id") -> DataFrame:
    """Upcoming-birthday rows ordered by ``month_day`` text, then ``id``, then ``birth_date``.

    ``birth_date`` only breaks ties between rows of one id with another
    year, so the order is total up to identical rows. The order is a
    distributed range sort on these columns, so a placeholder day shared by
    many people is split across tasks by ``id``.
    """
    rows = upcoming_birthday_rows(df, as_of, months=months, birth_date=birth_date, id_col=id_col)
    return rows.orderBy(F.col("month_day").asc(), F.col(id_col).asc(), F.col(birth_date).asc())


def birthday_month_day_counts(df: DataFrame, *, birth_date: str = "birth_date") -> DataFrame:
    """``(month_day, birth_freq)``: rows per non-NULL month-day, compared as written."""
    return key_counts(df, month_day(birth_date), "month_day", "birth_freq")


def top_birthdays(df: DataFrame, k: int = DEFAULT_K, *, birth_date: str = "birth_date") -> DataFrame:
    """The ``k`` most common month-days, ties to the smaller text; ties at the cut are cut."""
    return top_k(birthday_month_day_counts(df, birth_date=birth_date), "birth_freq", "month_day", k, largest=True)


def rarest_upcoming_birthdays(df: DataFrame, as_of: AsOf = None, k: int = DEFAULT_K, *,
                              months: int = DEFAULT_HORIZON_MONTHS, birth_date: str = "birth_date",
                              id_col: str = "id") -> DataFrame:
    """The ``k`` least common month-days among upcoming birthdays; days without one never appear."""
    rows = upcoming_birthday_rows(df, as_of, months=months, birth_date=birth_date, id_col=id_col)
    counts = key_counts(rows, F.col("month_day"), "month_day", "birth_freq")
    return top_k(counts, "birth_freq", "month_day", k, largest=False)


def approx_top_birthdays(df: DataFrame, k: int = DEFAULT_K, *, birth_date: str = "birth_date",
                         max_items_tracked: int = 10_000) -> DataFrame:
    """Estimate the ``k`` most common month-days with a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` items and the
    sketches are merged, so memory stays bounded however many distinct
    month-day texts the data holds. When so many texts are about equally rare
    that the sketch names fewer than ``k``, other days fill the list with an
    estimate of 1. Returns ``(month_day, birth_freq_est)``.
    """
    days = df.select(month_day(birth_date).alias("month_day")).where(F.col("month_day").isNotNull())
    sketch = days.agg(F.expr(f"approx_top_k(month_day, {int(k)}, {int(max_items_tracked)})").alias("top"))
    named = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("month_day"), F.col("t.count").cast("double").alias("birth_freq_est")
    )
    # One day per hash bucket: enough different ones whenever the sketch had too many to track.
    others = days.groupBy(F.pmod(F.xxhash64("month_day"), F.lit(64 * k))).agg(F.min("month_day").alias("month_day"))
    both = named.unionByName(others.select("month_day", F.lit(1.0).alias("birth_freq_est")))
    best = both.groupBy("month_day").agg(F.max("birth_freq_est").alias("birth_freq_est"))
    return best.orderBy(F.desc("birth_freq_est"), "month_day").limit(k)


def upcoming_birthdays_by_month(df: DataFrame, as_of: AsOf = None, *, months: int = DEFAULT_HORIZON_MONTHS,
                                birth_date: str = "birth_date", id_col: str = "id") -> DataFrame:
    """``(year, month, births)``: upcoming birthdays per calendar month of their next occurrence.

    Rows are those of :func:`upcoming_birthdays`. A birthday whose month and
    day come on or after ``as_of``'s falls in ``as_of``'s year, otherwise in the
    next year; rows are ordered by that year and month, so the list starts at
    the as-of month. At most 12 groups, partially aggregated.
    """
    day = _as_of(as_of)
    rows = upcoming_birthday_rows(df, as_of, months=months, birth_date=birth_date, id_col=id_col)
    born = parse_birth_date(birth_date)
    later_this_year = (F.month(born) > F.month(day)) | (
        (F.month(born) == F.month(day)) & (F.dayofmonth(born) >= F.dayofmonth(day))
    )
    year = F.year(day) + F.when(later_this_year, F.lit(0)).otherwise(F.lit(1))
    return (
        rows.select(year.alias("year"), F.month(born).alias("month"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("births"))
        .orderBy("year", "month")
    )
