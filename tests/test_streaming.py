"""Streaming jobs: two runs with a stop in between equal the batch result, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os

from compare import same_rows
from memberlens.operators.birthdays import top_birthdays
from memberlens.plans.birthday_report import birthday_reports
from memberlens.operators.network import ip_prefix24_counts
from memberlens.schemas import MEMBER_SCHEMA
from memberlens.sources import new_database, new_location
from memberlens.sources.birthday_text import birthday_rows
from memberlens.streaming import jobs

AS_OF = dt.date(2024, 6, 15)
HEADER = "email,numPosts,yearSignup,referred,ipAddress"

# Made-up users files landing one after another; the last one repeats the first under a new name.
USER_FILES = [
    ("dt=2025-01-01/a.csv", [HEADER, "a@x.example,10,2020,m1|m2,192.0.2.1", "b@x.example,N/A,2020,,192.0.2.9"]),
    ("dt=2025-01-02/b.csv", [HEADER, "", "c@y.example,20000,2021,|,198.51.100.1", "d@y.example,1,2021,m3,bad"]),
    ("dt=2025-01-03/c.csv", [HEADER, 'e@z.example,3,2020,"m4, m5",192.0.2.200']),
    ("dt=2025-01-03/a-redo.csv", [HEADER, "a@x.example,10,2020,m1|m2,192.0.2.1", "b@x.example,N/A,2020,,192.0.2.9"]),
]

# Made-up birthday files, headers and blank lines included.
BIRTHDAY_FILES = [
    ("b1.csv", ["id,birthday", "1,2001-06-16", "2,2000-01-01", "3,1990-01-01", ""]),
    ("b2.csv", ["4,2001-05-15", "5,1999-12-31", "\\N,unknown", "6,1980-01-01"]),
    ("b3.csv", ["id,birth_date", "7,2001-2-3", "1,2001-06-16"]),
]


def _land(folder, files, stamp0=1_700_000_000):
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (stamp0 + i, stamp0 + i))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_prefix24_count_stream(spark, tmp_path):
    landing = str(tmp_path / "members")
    os.makedirs(landing)
    members = spark.createDataFrame(
        [(f"u{i}", i, 2020, None, f"192.0.{i % 3}.{i}") for i in range(30)] + [("x", 1, 1, None, "bad")] * 2,
        "email STRING, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING",
    )
    table = f"{new_database(spark, 'test')}.counts"
    ck = new_location(spark, "test-ck")
    for part in range(3):
        members.where(f"numPosts % 3 = {part}").write.mode("append").parquet(landing)
        stream = spark.readStream.schema(members.schema).parquet(landing)
        _run(jobs.stream_prefix24_counts(stream, table, ck))
    ok, msg = same_rows(_rows(spark.table(table)), _rows(ip_prefix24_counts(members)))
    assert ok, msg


def test_birthday_streams(spark, tmp_path):
    landing = str(tmp_path / "birthday")
    db = new_database(spark, "test")
    top, upcoming, counts = f"{db}.top", f"{db}.upcoming", f"{db}.counts"
    cks = [new_location(spark, "test-ck") for _ in range(3)]
    for wave in (BIRTHDAY_FILES[:1], BIRTHDAY_FILES[1:], []):
        _land(landing, wave)
        _run(jobs.stream_top_birthdays(spark, landing, top, cks[0]))
        _run(jobs.stream_upcoming_birthdays(spark, landing, upcoming, cks[1], as_of=AS_OF))
        _run(jobs.stream_birthday_day_counts(spark, landing, counts, cks[2], as_of=AS_OF))
    spark.sql(f"REFRESH TABLE {upcoming}")
    batch = birthday_rows(spark.read.text(landing))
    ok, msg = same_rows(_rows(spark.table(top)), _rows(top_birthdays(batch)), ordered=True)
    assert ok, msg
    report = jobs.birthday_reports_from_streams(spark, counts, upcoming)
    ok, msg = same_rows(_rows(report), _rows(birthday_reports(batch, AS_OF)))
    assert ok, msg


def test_state_partitions_leave_the_session_setting_alone(spark, tmp_path):
    landing = str(tmp_path / "birthday")
    _land(landing, BIRTHDAY_FILES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table = f"{new_database(spark, 'test')}.top"
    _run(jobs.stream_top_birthdays(spark, landing, table, new_location(spark, "test-ck"), state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    batch = birthday_rows(spark.read.text(landing))
    ok, msg = same_rows(_rows(spark.table(table)), _rows(top_birthdays(batch)), ordered=True)
    assert ok, msg


def test_users_stream_keeps_old_rows_and_takes_late_and_nested_files(spark, tmp_path):
    landing = str(tmp_path / "users")
    table, ck = f"{new_database(spark, 'test')}.users", new_location(spark, "test-ck")
    held = spark.createDataFrame([("old@x.example", 1, 2000, None, None)], MEMBER_SCHEMA)
    held.write.saveAsTable(table)
    _land(landing, [("new.csv", [HEADER, "new@x.example,1,2020,,"])])
    _run(jobs.stream_users_into_table(spark, landing, table, ck))
    _land(landing, [("2025/01/late.csv", [HEADER, "late@x.example,1,2020,,"])], stamp0=1_600_000_000)
    _run(jobs.stream_users_into_table(spark, landing, table, ck))
    held.write.mode("append").insertInto(table)
    emails = sorted(r.email for r in spark.table(table).collect())
    assert emails == ["late@x.example", "new@x.example", "old@x.example", "old@x.example"]


def test_a_replayed_table_batch_adds_nothing(spark):
    table = f"{new_database(spark, 'test')}.users"
    rows = spark.createDataFrame([("a@x.example", 1, 2000, None, None)], MEMBER_SCHEMA)
    append = jobs.table_batch_writer(spark, table, MEMBER_SCHEMA, "some-checkpoint")
    for batch_id in (0, 1, 1, 0):
        append(rows, batch_id)
    assert spark.table(table).count() == 2
