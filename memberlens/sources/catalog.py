"""Catalog tables and file datasets: read, create, overwrite and export.

These are the only functions in the library that run Spark jobs on their own
(writes); reads stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from memberlens.schemas import ddl


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of catalog table ``name``."""
    return spark.table(name)


def read_path(spark: SparkSession, path: str, format: str | None = None, **options: str) -> DataFrame:
    """A file dataset at any Hadoop path (local, ``hdfs://``, ``s3a://``).

    Without ``format`` the session's default data source is used
    (``spark.sql.sources.default``, Parquet unless configured otherwise).
    """
    return spark.read.load(path, format=format, **options)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, format: str = "parquet") -> bool:
    """Create an empty managed table from ``schema`` unless ``name`` exists.

    An existing table keeps its rows and schema. Returns whether the table
    exists afterwards.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {format}")
    return spark.catalog.tableExists(name)


def overwrite_table(df: DataFrame, name: str, *, single_file: bool = False, format: str = "parquet") -> bool:
    """Replace the rows and schema of table ``name`` with ``df``; report whether it exists.

    Tasks write in parallel; ``single_file`` funnels the write through one
    task for consumers that need a single file.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").format(format).saveAsTable(name)
    return df.sparkSession.catalog.tableExists(name)


def export_csv(df: DataFrame, path: str, *, single_file: bool = False) -> bool:
    """Write ``df`` as headed CSV into ``path``, replacing its contents.

    Returns whether the folder holds any data file afterwards (a listing, not
    a job).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return len(df.sparkSession.read.format("text").load(path).inputFiles()) > 0


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back under ``schema``."""
    return spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)
