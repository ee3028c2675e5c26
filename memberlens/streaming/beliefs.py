"""Keep the record of what was believed about each member current while users files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.operators.deliveries import BELIEF_COLUMNS, member_beliefs
from memberlens.streaming.jobs import _trigger

#: Members are dealt to this many partitions of the table. More make a small batch rewrite less of it.
BUCKETS = 64


def belief_batch_writer(spark: SparkSession, rows_dir: str, table: str, buckets: int = BUCKETS):
    """The micro-batch step of :func:`stream_member_beliefs`, safe to replay.

    Stores the batch's rows below ``rows_dir`` under the batch id, replacing
    what is there, and rewrites those partitions of ``table`` whose members the
    batch names, from all rows stored for them.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({BELIEF_COLUMNS}, bucket INT) USING parquet PARTITIONED BY (bucket)")
    bucket = F.pmod(F.hash("email"), F.lit(buckets)).alias("bucket")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession  # the query's own copy, so the setting stays within it
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Rows of a file are in the order of its blocks and, within one, in the order they are read.
        line_no = F.struct("block", F.monotonically_increasing_id().alias("row")).alias("line_no")
        rows = batch.where("email is not null").select("*", line_no, bucket).drop("block")
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{rows_dir}/batch_id={batch_id}")
        stored = session.read.schema(rows.schema).parquet(f"{rows_dir}/batch_id={batch_id}")
        touched = [row.bucket for row in stored.select("bucket").distinct().collect()]  # at most ``buckets``
        if touched:
            known = session.read.schema(rows.schema).parquet(rows_dir)
            revised = member_beliefs(known.where(F.col("bucket").isin(touched))).select("*", bucket)
            revised.write.insertInto(table, overwrite=True)

    return process


def stream_member_beliefs(deliveries: DataFrame, rows_dir: str, table: str, checkpoint: str, *, buckets: int = BUCKETS,
                          available_now: bool = True, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Keep ``table`` equal to :func:`member_beliefs` over every users file landed so far.

    ``deliveries`` is a stream as of :func:`memberlens.sources.member_csv.member_delivery_stream`. ``buckets``
    must stay the same over all runs with one ``rows_dir``. How files are split
    into batches does not change the result.
    """
    process = belief_batch_writer(deliveries.sparkSession, rows_dir, table, buckets)
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now, trigger_interval).start()
