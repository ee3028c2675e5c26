"""Approximate operators stay within their stated error against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from memberlens.operators import birthdays as bops
from memberlens.operators import network as nops
from memberlens.plans.jobs import read_birthdays, read_members


def test_distinct_networks_within_five_percent(spark):
    members = read_members(spark, os.path.join(data_root(), "sf0.01"))
    exact = nops.ip_prefix24_counts(members).count()
    estimate = nops.approx_distinct_prefix24(members).first().n_networks
    assert abs(estimate - exact) <= 0.05 * exact


def test_sketch_frequency_bounds(spark):
    members = read_members(spark, os.path.join(data_root(), "sf0.01"))
    n = members.count()
    exact = nops.ip_prefix24_frequency(members).select(
        "email", "ipAddress", F.col("freqIPv4First3Octets").alias("exact"))
    approx = nops.approx_ip_prefix24_frequency(members)
    assert approx.count() == n
    rows = approx.select(F.col("freq_est"), nops.prefix24("ipAddress").alias("p")).distinct().collect()
    per_key = {}
    for r in rows:
        per_key.setdefault(r.p, set()).add(r.freq_est)
    assert all(len(v) == 1 for v in per_key.values())
    exact_counts = {r.prefix24: r.freq for r in nops.ip_prefix24_counts(members).collect()}
    for key, values in per_key.items():
        est = values.pop()
        if key is None:
            assert est == 0.0
        else:
            assert exact_counts[key] <= est <= exact_counts[key] + 0.001 * n
    assert exact.count() == n


def test_approx_top_birthdays_bounds(spark):
    birthdays = read_birthdays(spark, os.path.join(data_root(), "sf0.01"))
    n = birthdays.count()
    exact = {r.month_day: r.birth_freq for r in bops.birthday_month_day_counts(birthdays).collect()}
    kth = sorted(exact.values(), reverse=True)[2]
    got = bops.approx_top_birthdays(birthdays).collect()
    assert len(got) == 3 and len({r.month_day for r in got}) == 3
    for r in got:
        assert abs(r.birth_freq_est - exact[r.month_day]) <= 0.001 * n
        assert exact[r.month_day] >= kth - 0.001 * n


def test_approx_top_birthdays_names_k_days_among_very_many(spark):
    days = spark.range(300_000).select(F.concat(F.lit("2000-01-"), F.col("id").cast("string")).alias("birth_date"))
    got = bops.approx_top_birthdays(days).collect()
    assert len({r.month_day for r in got}) == 3 and all(0 < r.birth_freq_est <= 1 + 300 for r in got)
