"""Catalog tables, file datasets, the CSV export and the schema check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from memberlens.schemas import ENRICHED_MEMBER_SCHEMA, MEMBER_SCHEMA, SchemaMismatchError, schema_conform
from memberlens.sources import (
    create_table_if_absent,
    export_csv,
    new_database,
    new_location,
    overwrite_table,
    read_path,
    read_table,
)

MEMBER_DDL = "email STRING, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING"

# Made-up member rows: a repeat, padding, commas and quotes, NULLs and non-ASCII text.
ROWS = [
    ("a@x.example", 1, 2020, "m1|m2", "192.0.2.1"),
    ("a@x.example", 1, 2020, "m1|m2", "192.0.2.1"),
    ("  padded@x.example  ", None, None, "", None),
    ('comma,"quote"@x.example', 5, 2021, "a, b", "192.0.2.1\n"),
    (None, 2147483647, 0, "\t", "ünïcode"),
]


@pytest.fixture()
def members(spark):
    return spark.createDataFrame(ROWS, MEMBER_DDL)


def test_create_if_absent_keeps_existing(spark, members):
    db = new_database(spark, "test")
    users = f"{db}.users"
    assert create_table_if_absent(spark, users, MEMBER_SCHEMA)
    assert spark.table(users).count() == 0
    assert spark.table(users).schema.simpleString() == MEMBER_SCHEMA.simpleString()
    overwrite_table(members, users)
    assert create_table_if_absent(spark, users, ENRICHED_MEMBER_SCHEMA)
    assert spark.table(users).count() == len(ROWS)
    assert spark.table(users).columns == [f.name for f in MEMBER_SCHEMA.fields]


def test_overwrite_replaces_rows_and_schema(spark, members):
    users = f"{new_database(spark, 'test')}.users"
    spark.createDataFrame([(1, "old")], "legacy BIGINT, note STRING").write.saveAsTable(users)
    assert overwrite_table(members, users)
    back = read_table(spark, users)
    assert back.schema.simpleString() == MEMBER_SCHEMA.simpleString()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    assert overwrite_table(members, users, single_file=True)
    assert read_table(spark, users).count() == len(ROWS)


def test_path_round_trip(spark, members):
    path = new_location(spark, "test-path")
    members.write.parquet(path)
    assert sorted(map(tuple, read_path(spark, path).collect()), key=str) == sorted(ROWS, key=str)
    assert read_path(spark, path, format="parquet").columns == members.columns


def test_schema_conform(spark, members):
    wider = members.withColumn("extra", F.lit(1)).select("extra", *reversed(members.columns))
    assert schema_conform(wider).columns == members.columns
    narrow = members.withColumn("numPosts", F.col("numPosts").cast("short"))
    assert dict(schema_conform(narrow).dtypes)["numPosts"] == "int"
    with pytest.raises(SchemaMismatchError):
        schema_conform(members.drop("referred"))
    with pytest.raises(SchemaMismatchError):
        schema_conform(members.withColumn("numPosts", F.col("numPosts").cast("bigint")))
    with pytest.raises(SchemaMismatchError):
        schema_conform(members.withColumn("yearSignup", F.col("yearSignup").cast("string")))


def test_single_file_export_and_formatted_path_scan(spark, members):
    import os

    path = new_location(spark, "test-one-csv")
    assert export_csv(members.repartition(4), path, single_file=True)
    local = path.replace("file:", "")
    assert len([f for f in os.listdir(local) if f.startswith("part-")]) == 1
    back = read_path(spark, path, format="csv", header="true")
    assert back.columns == members.columns
    assert back.count() == len(ROWS)
