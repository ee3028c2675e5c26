"""Where jobs put their tables and files: the session's shared folder, else its warehouse."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from memberlens.sources import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """Stands in for a session; only its settings are read."""

    def __init__(self, settings=None):
        self.conf = _Conf(settings or {})


def test_shared_root_prefers_checkpoint_dir():
    session = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert workspace.shared_root(session) == "hdfs://nn/shared"


def test_shared_root_falls_back_to_warehouse():
    session = _Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse"})
    assert workspace.shared_root(session) == "s3a://bucket/warehouse"


def test_shared_root_refuses_without_settings():
    with pytest.raises(RuntimeError):
        workspace.shared_root(_Session())


def test_new_locations_are_unique_and_under_the_root():
    session = _Session({"spark.checkpoint.dir": "/shared"})
    first, second = workspace.new_location(session, "x"), workspace.new_location(session, "x")
    assert first != second and first.startswith("/shared/x-") and second.startswith("/shared/x-")


def test_new_database_lives_under_the_shared_root(spark):
    name = workspace.new_database(spark, "ws")
    location = spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").where("info_name = 'Location'").first().info_value
    assert workspace.shared_root(spark).replace("file:", "") in location


def test_large_rows_are_stored_in_small_row_groups(spark):
    megabyte = "unhex(array_join(transform(sequence(1, 32768), n -> sha2(concat(id, '-', n), 256)), '')) as data"
    rows = spark.range(0, 12, 1, 1).selectExpr("id", megabyte)
    stored = workspace.store(rows, "large", row_group=2 << 20)
    assert pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://")).metadata.num_row_groups >= 4
    assert sorted(r.id for r in stored.collect()) == list(range(12))


def test_store_hands_few_rows_to_python_at_once(spark):
    before = spark.conf.get(workspace.PYTHON_ROWS_KEY)
    sizes = lambda batches: (batch.head(1).assign(id=len(batch)) for batch in batches)
    frame = spark.range(100, numPartitions=1).mapInPandas(sizes, "id long")
    assert {r.id for r in workspace.store(frame, "batches", python_rows=10).collect()} == {10}
    assert spark.conf.get(workspace.PYTHON_ROWS_KEY) == before
    assert {r.id for r in frame.collect()} == {100}
