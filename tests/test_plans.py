"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import os

from conftest import data_root
from memberlens.operators import birthdays as bops
from memberlens.operators import members as mops
from memberlens.operators import network as nops
from memberlens.plans.jobs import read_birthdays, read_members


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.001")


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_address_counts_stream_members_through_broadcast_joins(spark):
    plan = _final_plan(nops.ip_address_frequencies(read_members(spark, _folder())))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Window" not in plan
    assert "EvalPython" not in plan
    # Both address counts come from one scan of the address column, broadcast once and reused.
    assert plan.count("FileScan parquet [ipAddress") == 1
    assert "ReusedExchange" in plan


def test_peak_years_do_not_join_members(spark):
    flagged = mops.peak_signup_year_flag(read_members(spark, _folder()))
    top = flagged._jdf.queryExecution().optimizedPlan()
    assert (top.nodeName(), top.children().head().nodeName()) == ("Project", "LogicalRelation")


def test_operators_build_without_jobs(spark):
    members, birthdays = read_members(spark, _folder()), read_birthdays(spark, _folder())
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    nops.ip_prefix24_frequency(nops.ip_class_c_frequency(members))
    nops.approx_ip_prefix24_frequency(members)
    mops.peak_signup_years(members)
    mops.posts_by_provider(mops.referral_count(mops.high_poster_flag(members)))
    bops.rarest_upcoming_birthdays(birthdays, "2024-06-15")
    bops.top_birthdays(birthdays)
    assert len(tracker.getJobIdsForGroup()) == before


def test_top_k_is_take_ordered(spark):
    plan = _plan(bops.top_birthdays(read_birthdays(spark, _folder())))
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(nops.ip_prefix24_counts(read_members(spark, _folder())))
    assert "FileScan parquet [ipAddress" in plan
    assert "PartialAggregate" in plan or "partial_count" in plan


def test_birthday_reports_share_one_aggregation(spark):
    from memberlens.plans.birthday_report import birthday_reports

    plan = _final_plan(birthday_reports(read_birthdays(spark, _folder()), "2024-06-15"))
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 2
