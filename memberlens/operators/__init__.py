"""Lazy DataFrame -> DataFrame operators over member and birthday tables."""

from memberlens.operators.birthdays import (
    age_at_date,
    approx_top_birthdays,
    birthday_month_day,
    birthday_month_day_counts,
    rarest_upcoming_birthdays,
    top_birthdays,
    upcoming_birthday_rows,
    upcoming_birthdays,
    upcoming_birthdays_by_month,
)
from memberlens.operators.frequency import attach_frequency, key_counts, top_k
from memberlens.operators.members import (
    high_poster_flag,
    peak_signup_year_flag,
    peak_signup_years,
    posts_by_provider,
    provider_post_share,
    referral_count,
    signup_year_counts,
)
from memberlens.operators.network import (
    approx_distinct_prefix24,
    approx_ip_prefix24_frequency,
    ip_class_c_counts,
    ip_class_c_frequency,
    ip_class_c_key,
    ip_prefix24_counts,
    ip_prefix24_frequency,
    ip_prefix24_key,
)

__all__ = [
    "age_at_date",
    "approx_distinct_prefix24",
    "approx_ip_prefix24_frequency",
    "approx_top_birthdays",
    "attach_frequency",
    "birthday_month_day",
    "birthday_month_day_counts",
    "high_poster_flag",
    "ip_class_c_counts",
    "ip_class_c_frequency",
    "ip_class_c_key",
    "ip_prefix24_counts",
    "ip_prefix24_frequency",
    "ip_prefix24_key",
    "key_counts",
    "peak_signup_year_flag",
    "peak_signup_years",
    "posts_by_provider",
    "provider_post_share",
    "rarest_upcoming_birthdays",
    "referral_count",
    "signup_year_counts",
    "top_birthdays",
    "top_k",
    "upcoming_birthday_rows",
    "upcoming_birthdays",
    "upcoming_birthdays_by_month",
]
