"""Month-day keys, ages, upcoming birthdays and day rankings on small frames."""

from __future__ import annotations

import datetime as dt

import pytest

from memberlens.operators import birthdays as bops
from memberlens.plans.birthday_report import REPORT_COLUMNS, birthday_reports

AS_OF = dt.date(2024, 6, 15)

# Made-up birthday rows: id, birth_date, expected month_day, age as of
# 2024-06-15, kept as upcoming. The first row stands for a header line read as data.
BIRTHDAY_EDGE = [
    (None, "day", None, None, False),
    (1, "2001-06-15", "06-15", 23, False),
    (2, "2001-06-16", "06-16", 22, True),
    (3, "2000-05-15", "05-15", 24, False),
    (4, "2001-05-15", "05-15", 23, True),
    (5, "2001-05-16", "05-16", 23, False),
    (6, "2000-02-29", "02-29", 24, True),
    (7, "2001-03-31", "03-31", 23, True),
    (8, "2001-2-3", "2-3", 23, True),
    (9, "2001-02-30", "02-30", None, False),
    (10, "2001", None, None, False),
    (11, None, None, None, False),
    (12, "2024-12-01", "12-01", 0, False),
    (13, "2025-12-01", "12-01", -1, True),
]


@pytest.fixture(scope="module")
def birthdays(spark):
    return spark.createDataFrame([r[:2] for r in BIRTHDAY_EDGE], "id INT, birth_date STRING")


def test_month_day(birthdays):
    got = {r.id: r.month_day for r in bops.birthday_month_day(birthdays).collect()}
    assert got == {r[0]: r[2] for r in BIRTHDAY_EDGE}


def test_month_day_is_text_slicing(spark):
    texts = ["1990-01-01T00:00:00", "2001-02-", "2001-02", "", "1990/01/01", "a-b-c-d", " 2001-01-01"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, birth_date STRING")
    got = [r.month_day for r in bops.birthday_month_day(df).orderBy("id").collect()]
    assert got == ["01-01T00:00:00", "02-", None, None, None, "b-c", "01-01"]


def test_age(birthdays):
    got = {r.id: r.age for r in bops.age_at_date(birthdays, AS_OF).collect()}
    assert got == {r[0]: r[3] for r in BIRTHDAY_EDGE}
    assert dict(bops.age_at_date(birthdays, AS_OF).dtypes)["age"] == "int"


def test_age_accepts_time_suffix_only(spark):
    texts = ["2000-06-15 10:00", "2000-06-15T10:00", "2000-06-15x", " 2000-06-15", "2000-06-15 "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, birth_date STRING")
    got = [r.age for r in bops.age_at_date(df, AS_OF).orderBy("id").collect()]
    assert got == [24, 24, None, None, 24]


def test_upcoming(birthdays):
    rows = bops.upcoming_birthdays(birthdays, AS_OF).collect()
    assert sorted(r.id for r in rows) == sorted(r[0] for r in BIRTHDAY_EDGE if r[4])
    assert [r.month_day for r in rows] == sorted(r.month_day for r in rows)


def test_upcoming_snaps_to_month_end(spark):
    df = spark.createDataFrame([(7, "2001-03-31"), (8, "2001-03-30")], "id INT, birth_date STRING")
    kept = [r.id for r in bops.upcoming_birthdays(df, dt.date(2024, 4, 30)).collect()]
    assert kept == [8, 7]
    kept_mid = [r.id for r in bops.upcoming_birthdays(df, dt.date(2024, 4, 29)).collect()]
    assert 7 not in kept_mid


def test_rankings(birthdays):
    top = [tuple(r) for r in bops.top_birthdays(birthdays).collect()]
    assert top == [("05-15", 2), ("12-01", 2), ("02-29", 1)]
    rare = [tuple(r) for r in bops.rarest_upcoming_birthdays(birthdays, AS_OF).collect()]
    assert rare == [("02-29", 1), ("03-31", 1), ("05-15", 1)]


def test_repeated_rows_count(spark):
    df = spark.createDataFrame([(1, "2001-01-01")] * 3 + [(2, "1999-01-01")], "id INT, birth_date STRING")
    assert [tuple(r) for r in bops.top_birthdays(df, 5).collect()] == [("01-01", 4)]
    assert bops.upcoming_birthdays(df, AS_OF).count() == 4


def test_reports_share_one_date(birthdays):
    out = birthday_reports(birthdays, AS_OF)
    assert out.columns == REPORT_COLUMNS
    rows = out.collect()
    by = {}
    for r in rows:
        by.setdefault(r.report, []).append(r)
    assert len(by["top_birthdays"]) == 3 and len(by["rarest_upcoming_birthdays"]) == 3
    assert sorted(r.id for r in by["upcoming_birthdays"]) == sorted(r[0] for r in BIRTHDAY_EDGE if r[4])
    assert all(r.birth_freq is None for r in by["upcoming_birthdays"])
    assert all(r.id is None and r.birth_date is None for r in by["top_birthdays"])


def test_approx_top_birthdays_is_close(birthdays):
    got = {r.month_day: r.birth_freq_est for r in bops.approx_top_birthdays(birthdays).collect()}
    assert len(got) == 3
    assert got["05-15"] == 2.0 and got["12-01"] == 2.0


def test_upcoming_by_month(birthdays):
    got = [tuple(r) for r in bops.upcoming_birthdays_by_month(birthdays, AS_OF).collect()]
    assert got == [(2024, 6, 1), (2024, 12, 1), (2025, 2, 2), (2025, 3, 1), (2025, 5, 1)]
