"""Text files as numbered lines: ``(file, line_no, line)`` computed in parallel.

Spark's text source splits large files across tasks and carries no line
numbers. Each row gets its position from ``monotonically_increasing_id``
(task id in the high bits, row index within the task in the low bits), and a
per-split table (one row per file split, not per line) supplies the lines that
precede each split in its file. Reports that need only a few lines pick them
before they are joined with that table.

Both scans of the text files list the same files with the same splits in the
same order, so a row's position is the same in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A line is blank when it holds only characters up to U+0020.
BLANK_LINE = r"\A[\x00-\x20]*\z"

# File streams skip files much older than the newest one unless told otherwise.
ANY_AGE = {"maxFileAge": "36500d"}


def read_text_lines(spark: SparkSession, path: str, *, keep_carriage_return: bool = False,
                    recursive: bool = True) -> DataFrame:
    """The text files under ``path`` as a ``value`` column, one row per line.

    By default a line ends at ``\\n``, ``\\r\\n`` or ``\\r``. With
    ``keep_carriage_return`` only ``\\n`` ends a line, so a carriage return
    before it stays part of the line's text.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", str(recursive).lower())
    if keep_carriage_return:
        reader = reader.option("lineSep", "\n")
    return reader.load(path)


def number_lines(text: DataFrame, *, value: str = "value",
                 only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(file, line_no, line, is_header)`` for a text-source frame.

    ``line_no`` counts from 1 within each file. ``is_header`` marks the first
    non-blank line of each file, the line a headed CSV reader takes as the
    header (it is looked for in the file's first split, as Spark's CSV reader
    does). ``only`` picks the rows to number by their ``line``, and may append
    columns, which are kept.
    """
    raw = text.select(
        F.col(value).alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    splits = raw.groupBy("file", "block_start").agg(
        F.min("pos").alias("first_pos"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~F.col("line").rlike(BLANK_LINE), F.col("pos"))).alias("first_content_pos"),
    )
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    picked = only(raw) if only else raw
    numbered = picked.join(splits, ["file", "block_start"], "inner")
    return numbered.select(
        "file",
        (F.col("pos") - F.col("first_pos") + F.col("offset") + 1).cast("int").alias("line_no"),
        "line",
        ((F.col("block_start") == 0) & (F.col("pos") == F.col("first_content_pos"))).alias("is_header"),
        *(c for c in picked.columns if c not in raw.columns),
    )


def read_numbered_lines(spark: SparkSession, path: str, *, keep_carriage_return: bool = False) -> DataFrame:
    """:func:`number_lines` over the text files under ``path``."""
    return number_lines(read_text_lines(spark, path, keep_carriage_return=keep_carriage_return))
