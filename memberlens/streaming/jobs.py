"""Streaming jobs that keep member and birthday results current while files land.

All jobs are Structured Streaming queries over a landing folder, with a
checkpoint folder that records which files each micro-batch took. Restarting
a job with the same checkpoint resumes after the last committed batch, so no
file is counted twice and none is lost. Results reach their tables through
sinks that are safe to replay:

* row outputs write each batch into a folder of its own below the table's
  location, which a replay overwrites; rows the table holds already, or gets
  from other jobs, stay visible;
* aggregates are kept in Spark's state store and written in complete mode
  with an overwrite, so replaying a batch writes the same table again;
* the member enrichment stores each batch's rows, and their counts per year
  and network, under the batch id (a replay overwrites them) and then rebuilds
  the enriched table from all stored rows, because every new row can change
  every member's counts and peak-year flag.

``available_now=True`` processes what has landed and stops (a scheduled
run); otherwise the query keeps running with ``trigger_interval``.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from memberlens.functions.birthdays import month_day
from memberlens.operators.birthdays import DEFAULT_K, upcoming_birthday_rows
from memberlens.operators.frequency import top_k
from memberlens.operators.members import signup_year_counts
from memberlens.operators.network import address_counts, ip_prefix24_counts
from memberlens.plans.birthday_report import birthday_day_counts
from memberlens.plans.enrichment import ENRICHMENT_MIN_POSTS, enrich_members
from memberlens.schemas import MEMBER_COLUMNS, MEMBER_SCHEMA
from memberlens.sources.birthday_text import birthday_text_stream
from memberlens.sources.catalog import create_table_if_absent, overwrite_table
from memberlens.sources.member_csv import member_csv_stream


@contextlib.contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A streaming aggregation keeps as many state partitions as
    ``spark.sql.shuffle.partitions`` held when its checkpoint was created, and
    adaptive execution does not coalesce them; size it to the state, not to a
    batch job's shuffle. The query runs on its own copy of the session
    settings taken at start, so the caller's setting is restored right after.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _trigger(writer: DataStreamWriter, available_now: bool, trigger_interval: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)


def _fixed_day(as_of: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def table_batch_writer(spark: SparkSession, table: str, schema: T.StructType, checkpoint: str):
    """The micro-batch step that appends rows to ``table``, safe to replay.

    The table is created from ``schema`` when absent. Each batch overwrites its
    own folder below the table's location, named after the checkpoint and the
    batch id, and the table reads all folders there.
    """
    create_table_if_absent(spark, table, schema)
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    location = described.where("col_name = 'Location'").first()["data_type"]
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/stream-{stream}-{batch_id}")
        batch.sparkSession.catalog.refreshTable(table)

    return append


def stream_users_into_table(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, *,
                            available_now: bool = True, trigger_interval: str = "1 minute",
                            **source_options: str) -> StreamingQuery:
    """Append every newly landed users CSV file to table ``table``, exactly once.

    The table is created from the declared member schema when absent.
    """
    rows = member_csv_stream(spark, landing_dir, **source_options).select(*MEMBER_COLUMNS)
    append = table_batch_writer(spark, table, MEMBER_SCHEMA, checkpoint)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, trigger_interval).start()


def enrichment_batch_writer(spark: SparkSession, rows_dir: str, output_table: str,
                            min_posts: int = ENRICHMENT_MIN_POSTS):
    """The micro-batch step of :func:`stream_member_enrichment`, safe to replay.

    Stores the batch's rows and counts below ``rows_dir`` under the batch id,
    replacing what is there, then overwrites ``output_table`` with the
    enrichment of all stored rows. Only new rows are counted; earlier batches
    add their stored counts. Running it again for the same batch id leaves the
    same state.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rows_dir}/rows/batch_id={batch_id}")
        new = spark.read.schema(MEMBER_SCHEMA).parquet(f"{rows_dir}/rows/batch_id={batch_id}")
        signup_year_counts(new).write.mode("overwrite").parquet(f"{rows_dir}/years/batch_id={batch_id}")
        address_counts(new).write.mode("overwrite").parquet(f"{rows_dir}/networks/batch_id={batch_id}")
        stored = spark.read.parquet(f"{rows_dir}/rows").select(*MEMBER_COLUMNS)
        years = spark.read.parquet(f"{rows_dir}/years").groupBy("yearSignup").agg(F.sum("signups").alias("signups"))
        networks = spark.read.parquet(f"{rows_dir}/networks").groupBy("address_key").agg(F.sum("n").alias("n"))
        enriched = enrich_members(stored, min_posts, year_counts=years, network_counts=networks)
        if not overwrite_table(enriched, output_table):
            raise RuntimeError(f"table {output_table} is missing after the write")

    return process


def stream_member_enrichment(spark: SparkSession, landing_dir: str, rows_dir: str, output_table: str,
                             checkpoint: str, *, min_posts: int = ENRICHMENT_MIN_POSTS,
                             available_now: bool = True, trigger_interval: str = "1 minute",
                             **source_options: str) -> StreamingQuery:
    """Keep ``output_table`` equal to the enrichment of every users file processed so far.

    Each micro-batch runs :func:`enrichment_batch_writer`, which keeps the rows
    and their counts below ``rows_dir``.
    """
    rows = member_csv_stream(spark, landing_dir, **source_options).select(*MEMBER_COLUMNS)
    process = enrichment_batch_writer(spark, rows_dir, output_table, min_posts)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now, trigger_interval).start()


def stream_prefix24_counts(members: DataFrame, counts_table: str, checkpoint: str, *,
                           available_now: bool = True, trigger_interval: str = "1 minute",
                           state_partitions: int | None = None) -> StreamingQuery:
    """Maintain ``(prefix24, freq)`` in ``counts_table`` over a stream of member rows.

    The counts live in the state store (one entry per /24 network, at most
    2^24); each trigger overwrites the table with the complete counts.
    """
    counts = ip_prefix24_counts(members)

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, counts_table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    with _state_partitions(members.sparkSession, state_partitions):
        return _trigger(writer, available_now, trigger_interval).start()


def stream_top_birthdays(spark: SparkSession, landing_dir: str, result_table: str, checkpoint: str, *,
                         k: int = DEFAULT_K, available_now: bool = True, trigger_interval: str = "1 minute",
                         state_partitions: int | None = None, **source_options: str) -> StreamingQuery:
    """Keep the ``k`` most common month-days of all landed birthday files in ``result_table``."""
    rows = birthday_text_stream(spark, landing_dir, **source_options)
    counts = (
        rows.select(month_day("birth_date").alias("month_day"))
        .where(F.col("month_day").isNotNull())
        .groupBy("month_day")
        .agg(F.count(F.lit(1)).alias("birth_freq"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(top_k(batch, "birth_freq", "month_day", k), result_table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, available_now, trigger_interval).start()


def stream_upcoming_birthdays(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, *,
                              as_of: _dt.date | str, available_now: bool = True,
                              trigger_interval: str = "1 minute", **source_options: str) -> StreamingQuery:
    """Append the upcoming-birthday rows of every landed birthday file to ``table``, exactly once.

    ``as_of`` must stay the same over all runs with one checkpoint.
    """
    day = _fixed_day(as_of)
    rows = upcoming_birthday_rows(birthday_text_stream(spark, landing_dir, **source_options), day)
    append = table_batch_writer(spark, table, rows.schema, checkpoint)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, trigger_interval).start()


def stream_birthday_day_counts(spark: SparkSession, landing_dir: str, counts_table: str, checkpoint: str, *,
                               as_of: _dt.date | str, available_now: bool = True,
                               trigger_interval: str = "1 minute", state_partitions: int | None = None,
                               **source_options: str) -> StreamingQuery:
    """Maintain ``(month_day, birth_freq, upcoming_freq)`` over all landed birthday files.

    One stateful aggregation feeds both rankings: ``birth_freq`` counts every
    row with the month-day, ``upcoming_freq`` those whose age changes by the
    horizon of the fixed ``as_of``.
    """
    rows = birthday_text_stream(spark, landing_dir, **source_options)
    counts = birthday_day_counts(rows, _fixed_day(as_of))

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, counts_table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, available_now, trigger_interval).start()


def birthday_reports_from_streams(spark: SparkSession, counts_table: str, upcoming_table: str,
                                  k: int = DEFAULT_K) -> DataFrame:
    """The three birthday reports from the tables the two birthday streams maintain."""
    counts = spark.table(counts_table)
    known = counts.where(F.col("month_day").isNotNull())
    top = top_k(known.select("month_day", "birth_freq"), "birth_freq", "month_day", k)
    rare = top_k(
        known.where(F.col("upcoming_freq") > 0).select("month_day", F.col("upcoming_freq").alias("birth_freq")),
        "birth_freq", "month_day", k, largest=False,
    )
    none_int, none_str, none_long = (F.lit(None).cast(t) for t in ("int", "string", "long"))
    return (
        top.select(F.lit("top_birthdays").alias("report"), none_int.alias("id"), none_str.alias("birth_date"),
                   "month_day", "birth_freq")
        .unionByName(spark.table(upcoming_table).select(
            F.lit("upcoming_birthdays").alias("report"), "id", "birth_date", "month_day",
            none_long.alias("birth_freq")))
        .unionByName(rare.select(F.lit("rarest_upcoming_birthdays").alias("report"), none_int.alias("id"),
                                 none_str.alias("birth_date"), "month_day", "birth_freq"))
    )
