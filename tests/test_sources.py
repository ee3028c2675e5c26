"""Reading the users CSV feed, its malformed lines, numbered lines and the birthday text table."""

from __future__ import annotations

import os

import pytest

from compare import same_rows
from feed_rules import birthday_rows
from sample_feeds import BIRTHDAY_FILES, USER_FILES, write_files
from memberlens.sources import (
    BIRTHDAY_TABLE_COMMENT,
    new_database,
    read_birthday_table,
    read_numbered_lines,
    register_birthday_table,
)

@pytest.fixture()
def user_dir(tmp_path):
    root = str(tmp_path / "users")
    return root, write_files(root, USER_FILES)


@pytest.fixture()
def birthday_dir(tmp_path):
    root = str(tmp_path / "birthday")
    return root, write_files(root, BIRTHDAY_FILES)


def test_numbered_lines_across_splits(spark, tmp_path):
    path = tmp_path / "big.txt"
    lines = [f"line {i}" + ("x" * (i % 50)) for i in range(4000)]
    path.write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_numbered_lines(spark, str(path))
        assert got.rdd.getNumPartitions() > 4
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == [(i + 1, line) for i, line in enumerate(lines)]


def test_birthday_table(spark, birthday_dir):
    root, lines = birthday_dir
    table = f"{new_database(spark, 'test')}.birthday"
    assert register_birthday_table(spark, root, table)
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Comment'").first().data_type == \
        BIRTHDAY_TABLE_COMMENT
    ok, msg = same_rows([tuple(r) for r in read_birthday_table(spark, table).collect()], birthday_rows(lines))
    assert ok, msg
    ok, msg = same_rows([tuple(r) for r in read_birthday_table(spark, table, header=True).collect()],
                        birthday_rows(lines, header=True))
    assert ok, msg


def test_birthday_table_left_alone_and_files_kept(spark, birthday_dir, tmp_path):
    root, _ = birthday_dir
    table = f"{new_database(spark, 'test')}.birthday"
    assert register_birthday_table(spark, root, table)
    other = str(tmp_path / "elsewhere")
    os.makedirs(other)
    assert not register_birthday_table(spark, other, table)
    assert read_birthday_table(spark, table).count() == sum(len(v) for v in BIRTHDAY_FILES.values())
    spark.sql(f"DROP TABLE {table}")
    assert sorted(os.listdir(root)) == sorted(BIRTHDAY_FILES)


def test_malformed_birthday_lines(spark, birthday_dir):
    from memberlens.sources import malformed_birthday_lines, read_text_lines

    root, lines = birthday_dir
    got = {(os.path.basename(r.file), r.line_no): r.reason
           for r in malformed_birthday_lines(read_text_lines(spark, root, keep_carriage_return=True)).collect()}
    assert got == {
        ("one.csv", 1): "bad_id", ("one.csv", 5): "field_count", ("one.csv", 6): "bad_date",
        ("one.csv", 7): "bad_id", ("one.csv", 8): "bad_id", ("one.csv", 9): "field_count",
        ("one.csv", 10): "field_count", ("one.csv", 11): "bad_id",
        ("two.csv", 3): "bad_id", ("two.csv", 4): "bad_id",
    }
    with_header = malformed_birthday_lines(read_text_lines(spark, root), header=True).collect()
    assert ("one.csv", 1) not in {(os.path.basename(r.file), r.line_no) for r in with_header}


def test_feed_files(spark, user_dir, tmp_path):
    from memberlens.sources import read_feed_files

    root, _ = user_dir
    copy = os.path.join(root, "dt=2025-01-01", "a-redo.csv")
    with open(os.path.join(root, "dt=2025-01-01", "a.csv"), "rb") as src, open(copy, "wb") as dst:
        dst.write(src.read())
    os.utime(os.path.join(root, "dt=2025-01-01", "a.csv"), (1_735_700_000, 1_735_700_000))
    os.utime(os.path.join(root, "dt=2025-01-02", "b.csv"), (1_735_800_000, 1_735_800_000))
    os.utime(copy, (1_736_000_000, 1_736_000_000))
    rows = {os.path.basename(r.file): r for r in read_feed_files(spark, root).collect()}
    assert set(rows) == {"a.csv", "b.csv", "a-redo.csv"}
    assert rows["a-redo.csv"].duplicate_of.endswith("dt=2025-01-01/a.csv")
    assert rows["a.csv"].duplicate_of is None and rows["b.csv"].duplicate_of is None
    assert (rows["a.csv"].lines, rows["a.csv"].data_lines) == (11, 8)
    assert (rows["b.csv"].lines, rows["b.csv"].data_lines) == (5, 3)
    assert str(rows["a.csv"].path_date) == "2025-01-01"
    assert rows["a-redo.csv"].days_late == 3


# Made-up lines that readers split differently: stray quotes, carriage returns inside a line, very many fields.
AWKWARD_LINES = {
    "a\rb@x.example,1,2020,m1,192.0.2.1": ("a\rb@x.example", 1, 2020, "m1", "192.0.2.1"),
    '"unclosed,1,2020,m1,192.0.2.1': ('"unclosed', 1, 2020, "m1", "192.0.2.1"),
    '"back\\",1,2020,m1,192.0.2.1': ("back\\", 1, 2020, "m1", "192.0.2.1"),
    'u2,1,2020,m1,"192.0.2.1': ("u2", 1, 2020, "m1", '"192.0.2.1'),
    '"x,y","7",,"",z\r': ("x,y", 7, None, None, "z"),
    "wide,1,2020,m1,z" + "," * 21_000: ("wide", 1, 2020, "m1", "z"),
    "\0nul@x.example,1,2020,m1,192.0.2.1": ("\0nul@x.example", 1, 2020, "m1", "192.0.2.1"),
    '\0,"\0",2020,a\0b\0,\0\0': ("\0", None, 2020, "a\0b\0", "\0\0"),
}


def test_a_carriage_return_inside_a_birthday_line(spark, tmp_path):
    from memberlens.sources import new_database
    from memberlens.sources.birthday_text import birthday_text_stream, read_birthday_table, register_birthday_table

    (tmp_path / "b.csv").write_bytes(b"1,2000-01-0\r1\n2,2001-02-03\r\n3\r,x\n")
    table = f"{new_database(spark, 'test')}.birthday"
    register_birthday_table(spark, str(tmp_path), table)
    expected = [(1, "2000-01-0\r1"), (2, "2001-02-03"), (None, "x")]
    assert sorted(map(tuple, read_birthday_table(spark, table).collect()), key=str) == expected
    query = birthday_text_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("cr_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(map(tuple, spark.table("cr_lines").collect()), key=str) == expected


def test_feed_inventory_of_many_equal_files(spark, tmp_path):
    from memberlens.sources import read_feed_files

    for at in range(30):
        (tmp_path / f"f{at:02d}.csv").write_text("\n" if at < 2 else "email,numPosts\n")
        os.utime(tmp_path / f"f{at:02d}.csv", (1_700_000_000 + at, 1_700_000_000 + at))
    rows = {os.path.basename(r.file): r for r in read_feed_files(spark, str(tmp_path)).collect()}
    assert len(rows) == 30 and (rows["f00.csv"].lines, rows["f00.csv"].data_lines) == (1, 0)
    assert rows["f02.csv"].duplicate_of is None
    assert {os.path.basename(rows[f"f{at:02d}.csv"].duplicate_of) for at in range(3, 30)} == {"f02.csv"}
