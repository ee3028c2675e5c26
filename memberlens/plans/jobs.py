"""Runnable jobs over a data folder holding ``members.parquet`` and ``birthdays.parquet``.

Jobs that settle deliveries read the feeds' lines, ``member_lines.parquet``
and ``birthday_lines.parquet``.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame, except
those that store results, which write and return the stored table read back.
Fixed report parameters (as-of dates, thresholds) are keyword arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import birthdays as bops
from memberlens.operators import deliveries, emails, referrals, release
from memberlens.operators import members as mops
from memberlens.operators import network as nops
from memberlens.plans.birthday_report import birthday_reports
from memberlens.plans.enrichment import enrich_members
from memberlens.schemas import BIRTHDAY_SCHEMA, MEMBER_SCHEMA, schema_conform
from memberlens.sources.catalog import overwrite_table, read_table
from memberlens.sources.workspace import new_database

# The as-of date the birthday jobs use unless told otherwise.
REPORT_AS_OF = _dt.date(2024, 6, 15)
MONTH_END_AS_OF = _dt.date(2024, 4, 30)


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed members table of ``data_dir``, read under the declared schema (no inference job)."""
    return spark.read.schema(MEMBER_SCHEMA).parquet(f"{data_dir.rstrip('/')}/members.parquet")


def read_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed birthdays table of ``data_dir``, read under the declared schema (no inference job)."""
    return spark.read.schema(BIRTHDAY_SCHEMA).parquet(f"{data_dir.rstrip('/')}/birthdays.parquet")


# Members: flags, keys and frequencies appended to every row.

def flag_high_posters(spark: SparkSession, data_dir: str, threshold: int = mops.DEFAULT_MIN_POSTS) -> DataFrame:
    return mops.high_poster_flag(read_members(spark, data_dir), threshold)


def count_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.referral_count(read_members(spark, data_dir))


def tag_class_c_octet(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_class_c_key(read_members(spark, data_dir))


def tag_prefix24(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_prefix24_key(read_members(spark, data_dir))


def flag_peak_signup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.peak_signup_year_flag(read_members(spark, data_dir))


def class_c_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_class_c_frequency(read_members(spark, data_dir))


def prefix24_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_prefix24_frequency(read_members(spark, data_dir))


def approximate_prefix24_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.approx_ip_prefix24_frequency(read_members(spark, data_dir))


def conform_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the members table, under the schema its files declare, to the member record."""
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/members.parquet")
    return schema_conform(stored, MEMBER_SCHEMA)


# Members: aggregates.

def count_signups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.signup_year_counts(read_members(spark, data_dir))


def find_peak_signup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.peak_signup_years(read_members(spark, data_dir))


def count_class_c_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_class_c_counts(read_members(spark, data_dir))


def count_prefix24_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.ip_prefix24_counts(read_members(spark, data_dir))


def estimate_distinct_prefix24(spark: SparkSession, data_dir: str) -> DataFrame:
    return nops.approx_distinct_prefix24(read_members(spark, data_dir))


def total_posts_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.posts_by_provider(read_members(spark, data_dir))


def provider_shares_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.provider_post_share(read_members(spark, data_dir))


def compare_signup_cohorts(spark: SparkSession, data_dir: str, threshold: int = mops.DEFAULT_MIN_POSTS) -> DataFrame:
    return mops.signup_cohort_activity(read_members(spark, data_dir), threshold)


def find_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.email_conflicts(read_members(spark, data_dir))


def measure_referrers(spark: SparkSession, data_dir: str, threshold: int = mops.DEFAULT_MIN_POSTS) -> DataFrame:
    return referrals.referrer_activity(read_members(spark, data_dir), threshold)


def group_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.referral_groups(read_members(spark, data_dir))


def compare_top_referrers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return referrals.top_referrer_overlap(read_members(spark, data_dir), k)


def find_referral_rings(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return referrals.referral_rings(read_members(spark, data_dir), k)


def find_email_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return emails.email_typos(read_members(spark, data_dir))


def find_heavy_networks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return nops.heavy_networks(read_members(spark, data_dir), share)


def estimate_post_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.signup_year_post_percentiles(read_members(spark, data_dir))


def store_members_release(spark: SparkSession, data_dir: str, output_table: str = "members_release",
                          database: str | None = None, k: int = 20) -> DataFrame:
    """Build ``output_table``, which shows no group of fewer than ``k`` members, and return it read back."""
    name = f"{database or new_database(spark, 'release')}.{output_table}"
    if not overwrite_table(release.members_release(read_members(spark, data_dir), k), name):
        raise RuntimeError(f"table {name} is missing after the write")
    return read_table(spark, name)


# Deliveries of the line feeds.

USERS_FEEDS = ("member_lines", "member_update_lines")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.birth_date_per_person(_table(spark, data_dir, "birthday_lines"))


def list_birthday_greetings(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    """Members to greet, from the birthday feed, both users feeds and the table of who uses which e-mail."""
    first, later = (_table(spark, data_dir, name) for name in USERS_FEEDS)
    people = deliveries.birth_date_per_person(_table(spark, data_dir, "birthday_lines"))
    members = deliveries.member_versions(first.unionByName(later))
    return deliveries.birthday_greetings(people, _table(spark, data_dir, "member_persons"), members, as_of)


def find_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of files and the silence before them, for all three landing feeds."""
    return deliveries.delivery_gaps({name: _table(spark, data_dir, name) for name in (*USERS_FEEDS, "birthday_lines")})


def store_member_history(spark: SparkSession, data_dir: str, output_table: str = "member_history",
                         database: str | None = None) -> DataFrame:
    """Build ``output_table`` from all users deliveries, replacing it, and return it read back."""
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/member_lines.parquet")
    name = f"{database or new_database(spark, 'history')}.{output_table}"
    if not overwrite_table(deliveries.member_versions(lines), name):
        raise RuntimeError(f"table {name} is missing after the write")
    columns = ["email", "valid_from", "valid_to", *deliveries.VALUES]
    return read_table(spark, name).select(*columns)


# Members: the enrichment stored as a table.

def enrich_and_store_members(spark: SparkSession, data_dir: str, output_table: str = "users_output",
                             database: str | None = None) -> DataFrame:
    """Enrich the members table at threshold 10000 and overwrite ``output_table`` with it.

    Runs in ``database`` (default: a fresh one under the session's shared
    folder) and returns the stored table read back.
    """
    db = database or new_database(spark, "enrich")
    name = f"{db}.{output_table}"
    if not overwrite_table(enrich_members(read_members(spark, data_dir)), name):
        raise RuntimeError(f"table {name} is missing after the write")
    return read_table(spark, name)


# Birthdays.

def tag_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bops.birthday_month_day(read_birthdays(spark, data_dir))


def age_on_report_date(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    return bops.age_at_date(read_birthdays(spark, data_dir), as_of)


def list_upcoming_birthdays(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    return bops.upcoming_birthdays(read_birthdays(spark, data_dir), as_of)


def list_upcoming_birthdays_from_month_end(spark: SparkSession, data_dir: str,
                                           as_of: _dt.date = MONTH_END_AS_OF) -> DataFrame:
    return bops.upcoming_birthdays(read_birthdays(spark, data_dir), as_of)


def count_upcoming_birthdays_per_month(spark: SparkSession, data_dir: str,
                                       as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    return bops.upcoming_birthdays_by_month(read_birthdays(spark, data_dir), as_of)


def count_birthdays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bops.birthday_month_day_counts(read_birthdays(spark, data_dir))


def most_common_birthdays(spark: SparkSession, data_dir: str, k: int = bops.DEFAULT_K) -> DataFrame:
    return bops.top_birthdays(read_birthdays(spark, data_dir), k)


def rarest_upcoming_birthdays(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_AS_OF,
                              k: int = bops.DEFAULT_K) -> DataFrame:
    return bops.rarest_upcoming_birthdays(read_birthdays(spark, data_dir), as_of, k)


def estimate_most_common_birthdays(spark: SparkSession, data_dir: str, k: int = bops.DEFAULT_K) -> DataFrame:
    return bops.approx_top_birthdays(read_birthdays(spark, data_dir), k)


def birthday_reports_from_table(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_AS_OF,
                                k: int = bops.DEFAULT_K) -> DataFrame:
    return birthday_reports(read_birthdays(spark, data_dir), as_of, k)
