"""The end-to-end jobs on small files the tests write: users feed enrichment and birthday reports."""

from __future__ import annotations

import datetime as dt
import os

from compare import same_rows
from sample_feeds import BIRTHDAY_FILES, write_files
from memberlens.plans.birthday_report import birthday_reports, run_birthday_report
from memberlens.sources import new_database, new_location
from memberlens.sources.birthday_text import birthday_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_birthday_report_job(spark, tmp_path):
    root = str(tmp_path / "birthday")
    write_files(root, BIRTHDAY_FILES)
    table = f"{new_database(spark, 'test')}.birthday"
    as_of = dt.date(2024, 6, 15)
    got = run_birthday_report(spark, root, as_of, table=table)
    expected = birthday_reports(birthday_rows(spark.read.text(root)), as_of)
    ok, msg = same_rows(_rows(got), _rows(expected))
    assert ok, msg
    other = str(tmp_path / "other")
    os.makedirs(other)
    assert run_birthday_report(spark, other, as_of, table=table).count() == got.count()
    spark.sql(f"DROP TABLE {table}")
    assert sorted(os.listdir(root)) == sorted(BIRTHDAY_FILES)
