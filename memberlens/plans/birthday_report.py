"""The three birthday reports as one labelled frame sharing one as-of date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.birthdays import (
    DEFAULT_HORIZON_MONTHS,
    age_on,
    as_date,
    horizon_date,
    month_day,
    parse_birth_date,
)
from memberlens.operators.birthdays import DEFAULT_K, AsOf, upcoming_birthday_rows
from memberlens.sources.birthday_text import read_birthday_table, register_birthday_table

REPORT_COLUMNS = ["report", "id", "birth_date", "month_day", "birth_freq"]


def _resolve(as_of: AsOf) -> AsOf:
    return F.current_date() if as_of is None else as_of


def birthday_day_counts(df: DataFrame, as_of: AsOf = None, *, months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """``(month_day, birth_freq, upcoming_freq)``: rows per month-day, and those of them upcoming.

    One aggregation feeds both day rankings. The NULL month-day forms a group
    of its own; ``upcoming_freq`` counts rows whose age changes by the horizon.
    """
    born = parse_birth_date("birth_date")
    day = as_date(as_of) if as_of is not None else F.current_date()
    upcoming = F.coalesce(age_on(born, horizon_date(day, months)) != age_on(born, day), F.lit(False))
    return (
        df.select(month_day("birth_date").alias("month_day"), upcoming.alias("up"))
        .groupBy("month_day")
        .agg(F.count(F.lit(1)).alias("birth_freq"), F.count_if(F.col("up")).alias("upcoming_freq"))
    )


def birthday_reports(df: DataFrame, as_of: AsOf = None, k: int = DEFAULT_K) -> DataFrame:
    """Union of ``top_birthdays``, ``upcoming_birthdays`` and ``rarest_upcoming_birthdays``.

    ``as_of`` is resolved once, so all three reports use the same day. Columns a
    report lacks are NULL: ranked rows carry no id or birth date, upcoming rows
    no count. Upcoming rows keep repeats; the frame is unordered.

    Both rankings read one per-day aggregation, which Spark computes once and
    reuses. For that the two branches must keep identical aggregations: the
    NULL day is dropped after the top ``k + 1`` are taken rather than before
    aggregating (a filter on the key would be pushed below it), and each
    ranking ends its ordering with the other count (month-days are unique
    here, so that tie-breaker never decides anything) so that column pruning
    keeps both counts in both branches.
    """
    day = _resolve(as_of)
    counts = birthday_day_counts(df, day)
    top_order = [F.col("birth_freq").desc(), F.col("month_day").asc(), F.col("upcoming_freq").asc()]
    top = counts.orderBy(*top_order).limit(k + 1).where(F.col("month_day").isNotNull()).orderBy(*top_order).limit(k)
    rarest = (
        counts.where(F.col("upcoming_freq") > 0)
        .orderBy(F.col("upcoming_freq").asc(), F.col("month_day").asc(), F.col("birth_freq").asc())
        .limit(k)
        .select("month_day", F.col("upcoming_freq").alias("birth_freq"))
    )
    none_int, none_str, none_long = (F.lit(None).cast(t) for t in ("int", "string", "long"))
    upcoming = upcoming_birthday_rows(df, day).select(
        F.lit("upcoming_birthdays").alias("report"),
        F.col("id").cast("int").alias("id"),
        "birth_date",
        "month_day",
        none_long.alias("birth_freq"),
    )
    return (
        top.select(F.lit("top_birthdays").alias("report"), none_int.alias("id"), none_str.alias("birth_date"),
                   "month_day", "birth_freq")
        .unionByName(upcoming)
        .unionByName(rarest.select(F.lit("rarest_upcoming_birthdays").alias("report"), none_int.alias("id"),
                                   none_str.alias("birth_date"), "month_day", "birth_freq"))
    )


def run_birthday_report(spark: SparkSession, directory: str, as_of: AsOf = None, k: int = DEFAULT_K, *,
                        table: str = "birthday", header: bool = False) -> DataFrame:
    """Register the external birthday table over ``directory`` (if absent) and build the three reports.

    The files stay where they are; dropping the table later keeps them.
    """
    register_birthday_table(spark, directory, table)
    return birthday_reports(read_birthday_table(spark, table, header=header), as_of, k)
