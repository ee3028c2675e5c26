"""Where jobs put tables and intermediate files: the session's shared folder.

Every location is derived from ``spark.checkpoint.dir``, which a cluster sets
to a folder all executors share, or, when that is unset, from the session's
warehouse directory (``spark.sql.warehouse.dir``), where managed tables live
anyway. Nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
PYTHON_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, else its warehouse directory."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(WAREHOUSE_DIR_KEY, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    return root.rstrip("/")


def new_location(spark: SparkSession, stem: str) -> str:
    """A fresh, not yet existing path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{stem}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, stem: str = "memberlens") -> str:
    """Create a database whose tables live in a fresh folder under the shared root.

    Jobs that create fixed table names (``users``, ``users_output``,
    ``birthday``) run inside such a database so that runs never meet.
    """
    name = f"{stem}_{uuid.uuid4().hex[:12]}"
    location = new_location(spark, stem)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@contextmanager
def _rows_to_python(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Let jobs started inside hand at most ``rows`` rows to a Python worker at once."""
    if rows is None:
        yield
        return
    before = spark.conf.get(PYTHON_ROWS_KEY)
    spark.conf.set(PYTHON_ROWS_KEY, rows)
    try:
        yield
    finally:
        spark.conf.set(PYTHON_ROWS_KEY, before)


def store(
    frame: DataFrame, stem: str, compression: str = "snappy", row_group: int | None = None, python_rows: int | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read of the files, not a
    re-run of what led to them, and several readers share one computation.

    Pass ``row_group`` for rows of a megabyte or more. Parquet looks at sizes only
    every hundred rows, so that tasks would write and read hundreds of megabytes
    at once; with it, they hold about that many bytes.

    Pass ``python_rows`` where Python functions read long texts or binaries: tasks
    and their workers hold that many rows at once, instead of the session's
    ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """
    spark = frame.sparkSession
    path = new_location(spark, stem)
    large = {"parquet.block.size": row_group, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    with _rows_to_python(spark, python_rows):
        frame.write.options(compression=compression, **(large if row_group else {})).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
