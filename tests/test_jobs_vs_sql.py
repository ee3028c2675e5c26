"""Every table job against its expected-result SQL in DuckDB, on the smallest scale and on the dirty tables."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_rows, same_rows
from conftest import data_root
from memberlens.plans import jobs
from memberlens.plans import jobs_sql as sql

CASES = [
    (jobs.flag_high_posters, sql.HIGH_POSTER_FLAG_SQL, False),
    (jobs.count_referrals, sql.REFERRAL_COUNT_SQL, False),
    (jobs.tag_class_c_octet, sql.CLASS_C_KEY_SQL, False),
    (jobs.tag_prefix24, sql.PREFIX24_KEY_SQL, False),
    (jobs.flag_peak_signup_years, sql.PEAK_SIGNUP_YEAR_FLAG_SQL, False),
    (jobs.class_c_frequency, sql.CLASS_C_FREQUENCY_SQL, False),
    (jobs.prefix24_frequency, sql.PREFIX24_FREQUENCY_SQL, False),
    (jobs.count_signups_per_year, sql.SIGNUP_YEAR_COUNTS_SQL, False),
    (jobs.count_class_c_octets, sql.CLASS_C_COUNTS_SQL, False),
    (jobs.count_prefix24_networks, sql.PREFIX24_COUNTS_SQL, False),
    (jobs.find_peak_signup_years, sql.PEAK_SIGNUP_YEARS_SQL, False),
    (jobs.total_posts_by_provider, sql.POSTS_BY_PROVIDER_SQL, False),
    (jobs.provider_shares_of_posts, sql.PROVIDER_POST_SHARE_SQL, False),
    (jobs.compare_signup_cohorts, sql.SIGNUP_COHORT_ACTIVITY_SQL, False),
    (jobs.find_email_conflicts, sql.EMAIL_CONFLICTS_SQL, False),
    (jobs.measure_referrers, sql.REFERRER_ACTIVITY_SQL, False),
    (jobs.find_heavy_networks, sql.HEAVY_NETWORKS_SQL, False),
    (jobs.compare_top_referrers, sql.TOP_REFERRER_OVERLAP_SQL, False),
    (jobs.store_members_release, sql.MEMBERS_RELEASE_SQL, False),
    (jobs.find_delivery_gaps, sql.DELIVERY_GAPS_SQL, False),
    (jobs.conform_members, sql.MEMBER_ROWS_SQL, False),
    (jobs.enrich_and_store_members, sql.ENRICH_MEMBERS_SQL, False),
    (jobs.tag_month_day, sql.BIRTHDAY_MONTH_DAY_SQL, False),
    (jobs.age_on_report_date, sql.AGE_AT_DATE_SQL, False),
    (jobs.list_upcoming_birthdays, sql.UPCOMING_BIRTHDAYS_SQL, True),
    (jobs.list_upcoming_birthdays_from_month_end, sql.UPCOMING_BIRTHDAYS_MONTH_END_SQL, True),
    (jobs.count_birthdays_per_day, sql.BIRTHDAY_MONTH_DAY_COUNTS_SQL, False),
    (jobs.count_upcoming_birthdays_per_month, sql.UPCOMING_BIRTHDAYS_BY_MONTH_SQL, True),
    (jobs.most_common_birthdays, sql.TOP_BIRTHDAYS_SQL, True),
    (jobs.rarest_upcoming_birthdays, sql.RAREST_UPCOMING_BIRTHDAYS_SQL, True),
    (jobs.birthday_reports_from_table, sql.BIRTHDAY_REPORT_TABLE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, statement, ordered):
    folder = os.path.join(data_root(), scale)
    df = job(spark, folder)
    cols, expected = duckdb_rows(statement, folder)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected, ordered)
    assert ok, msg
