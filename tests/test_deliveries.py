"""Referral groups, settled birth dates and member history against brute-force versions and made-up cases."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from compare import same_rows
from conftest import data_root
from feed_rules import member_data_lines, strict_int
from memberlens.operators.deliveries import birth_date_per_person, member_beliefs, member_deliveries, member_versions
from memberlens.operators.referrals import referral_groups
from memberlens.plans import jobs

LINES = "file STRING, line_no INT, line STRING, arrived_at TIMESTAMP"
MEMBERS = "email STRING, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING"


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _read(scale, table):
    return pd.read_parquet(os.path.join(data_root(), scale, f"{table}.parquet"))


def _date(text):
    match = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?=[ T]|\Z)", text or "")
    try:
        return match and dt.date(*map(int, match.groups()))
    except ValueError:
        return None


def grouped_referrers(lists):
    """(referrer, group_id, group_referrers, group_referrals) by merging sets one row at a time."""
    group, named = {}, []
    for text in lists:
        ids = {e.strip(" ") for e in (text or "").split("|")}
        ids = {e for e in ids if re.fullmatch("m[0-9]+", e)}
        if ids:
            named.append(min(ids))
            merged = ids.union(*(group.get(i, ()) for i in ids))
            group.update(dict.fromkeys(merged, merged))
    rows = defaultdict(int)
    for first in named:
        rows[min(group[first])] += 1
    return [(i, min(g), len(g), rows[min(g)]) for i, g in group.items()]


def settled_dates(lines):
    dates = defaultdict(list)
    for row in lines.sort_values(["arrived_at", "file", "line_no"]).itertuples():
        parts = row.line.removesuffix("\r").split(",")
        person = strict_int(parts[0])
        if person is not None:
            dates[person] += filter(None, [_date(parts[1] if len(parts) > 1 else None)])
    return [(person, found[-1] if found else None, len(set(found))) for person, found in dates.items()]


def history(lines):
    arrived = dict(zip(zip(lines["file"], lines["line_no"]), lines["arrived_at"]))
    last = {}
    for file, line_no, _, fields in member_data_lines(lines):
        cells = [f or None for f in fields[:5]] + [None] * (5 - len(fields))
        day = _date(file.partition("dt=")[2][:10])
        if day and cells[0] is not None:
            values = (strict_int(cells[1]), strict_int(cells[2]), *cells[3:])
            found = (arrived[file, line_no], file, line_no, values)
            last[cells[0], day] = max(last.get((cells[0], day), found), found, key=lambda x: x[:3])
    out = []
    for (email, day), (*_, values) in sorted(last.items(), key=lambda x: x[0]):
        if out and out[-1][0] == email:
            if out[-1][3:] == values:
                continue
            out[-1] = (*out[-1][:2], day, *out[-1][3:])
        out.append((email, day, None, *values))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    cases = [
        (jobs.group_referrers, grouped_referrers(_read(scale, "members")["referred"])),
        (jobs.settle_birth_dates, settled_dates(_read(scale, "birthday_lines"))),
        (jobs.store_member_history, history(_read(scale, "member_lines"))),
    ]
    for job, expected in cases:
        ok, message = same_rows(_rows(job(spark, folder)), expected)
        assert ok, f"{job.__name__}: {message}"


def test_groups_follow_long_chains_and_ignore_other_entries(spark):
    # Made-up lists: a chain of 40 ids, a pair, a lone id, and rows that name nobody.
    lists = [f"m{i}| m{i + 1} " for i in range(100, 140)] + ["m9|m10|m9", "m10", "m7|M8|m8x|\tm6", None, "", "||"]
    members = spark.createDataFrame([(None, None, None, x, None) for x in lists], MEMBERS)
    found = _rows(referral_groups(members))
    assert sorted(found) == sorted(grouped_referrers(lists))
    assert ("m9", "m10", 2, 2) in found and ("m7", "m7", 1, 1) in found and ("m140", "m100", 41, 40) in found
    assert _rows(referral_groups(members.limit(0))) == []


def test_late_file_takes_its_place_in_history(spark):
    # Made-up deliveries: the file for the 2nd arrives last, and one for the 1st is delivered again.
    late, early = dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 5)
    files = [("dt=2025-01-01/a", early, "a@x,1,2020,,"), ("dt=2025-01-01/b", late, "a@x,2,2020,,"),
             ("dt=2025-01-03/a", early, "a@x,2,2020,,"), ("dt=2025-01-02/a", late, "a@x,3,2020,,"),
             ("dt=2025-02-30/a", late, "a@x,4,2020,,"), ("none/a", late, "a@x,5,2020,,")]
    rows = [row for f, at, line in files for row in ((f, 1, " ", at), (f, 2, "head", at), (f, 3, line, at))]
    found = sorted(_rows(member_versions(spark.createDataFrame(rows, LINES))))
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    assert [r[1:4] for r in found] == [(days[0], days[1], 2), (days[1], days[2], 3), (days[2], None, 2)]


def beliefs(lines):
    """The history as of each arrival, and when each of its versions began and ceased to be part of it."""
    open_, out = {}, []
    for moment in sorted(set(lines["arrived_at"])):
        now = set(history(lines[lines["arrived_at"] <= moment]))
        out += [(*version, open_.pop(version), moment) for version in open_.keys() - now]
        open_ |= dict.fromkeys(now - open_.keys(), moment)
    return out + [(*version, since, None) for version, since in open_.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_beliefs_equal_the_history_as_of_each_arrival(spark, scale):
    tables = ("member_lines", "member_update_lines")
    first, more = (spark.read.parquet(os.path.join(data_root(), scale, f"{t}.parquet")) for t in tables)
    found = _rows(member_beliefs(member_deliveries(first.union(more))))
    ok, message = same_rows(found, beliefs(pd.concat([_read(scale, t) for t in tables])))
    assert ok, message
    assert any(row[-1] for row in found)


def test_invalid_date_never_replaces_a_valid_one(spark):
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    lines = [("f", 1, "1,2001-2-3\r", at[1]), ("f", 2, "1,2001-02-30", at[1]), ("e", 9, "1,2001-02-03T00:00", at[0]),
             ("f", 3, "2,\\N", at[2]), ("f", 4, "id,birthday", at[2]), ("g", 1, "3,1999-01-01", at[0]), ("h", 1, "3,1998-01-01", at[0])]
    found = _rows(birth_date_per_person(spark.createDataFrame(lines, LINES)))
    assert sorted(found) == [(1, dt.date(2001, 2, 3), 1), (2, None, 0), (3, dt.date(1998, 1, 1), 2)]
