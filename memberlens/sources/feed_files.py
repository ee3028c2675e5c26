"""An inventory of the files in a landing folder: dates, lateness, sizes and redeliveries.

Feeds land as many files, some late and some delivered again under a new name
with the same lines. Redelivered files are read as new data (their rows count
twice), so operators need to see them. One row per file: the date in its path
(``dt=YYYY-MM-DD``), its arrival (the file's modification time), how many days
after the path date it landed, its line counts, and the earliest-arriving file
whose lines it repeats exactly.

Everything is aggregated per file: lines are numbered where they are read
(see :mod:`memberlens.sources.lines`) and each file is reduced to a
fingerprint of its numbered lines, so no file's text is gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.sources.lines import BLANK_LINE, number_lines, read_text_lines

# Hash values are folded into [0, 2^31) before summing, so sums cannot overflow.
_FOLD = 2**31 - 1


def _fingerprint(seed: int):
    return F.sum(F.pmod(F.xxhash64(F.col("line_no"), F.col("line"), F.lit(seed)), F.lit(_FOLD)))


def feed_files(text: DataFrame, listing: DataFrame) -> DataFrame:
    """``(file, path_date, arrived_at, days_late, lines, data_lines, duplicate_of)`` per file.

    ``listing`` names the files (``file``, ``arrived_at``) and ``text`` holds
    their lines; a listed file without lines has zero counts and repeats no other.

    ``data_lines`` excludes blank lines and the header (the first non-blank
    line). ``duplicate_of`` names the earliest-arriving other file with the
    same numbered lines (ties broken by name), compared by line count and two
    independent 31-bit hash sums; NULL for a file's first delivery.
    """
    numbered = number_lines(text)
    blank = F.col("line").rlike(BLANK_LINE)
    per_file = numbered.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~blank & ~F.col("is_header")).alias("data_lines"),
        _fingerprint(0).alias("h0"),
        _fingerprint(1).alias("h1"),
    )
    files = listing.join(per_file, "file", "left")
    same = ["lines", "h0", "h1"]
    firsts = files.where("lines > 0").groupBy(*same).agg(F.min(F.struct("arrived_at", "file"))["file"].alias("first"))
    files = files.join(firsts, same, "left")
    path_date = F.try_to_date(F.regexp_extract(F.col("file"), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return files.select(
        "file",
        path_date.alias("path_date"),
        "arrived_at",
        F.datediff(F.to_date("arrived_at"), path_date).alias("days_late"),
        F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
        F.coalesce("data_lines", F.lit(0)).cast("int").alias("data_lines"),
        F.when(F.col("first") != F.col("file"), F.col("first")).alias("duplicate_of"),
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`feed_files` of every text file under ``path``; files of no bytes are not listed, as Spark skips them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    listing = found.select(F.col("_metadata.file_path").alias("file"), F.col("modificationTime").alias("arrived_at"))
    return feed_files(read_text_lines(spark, path, keep_carriage_return=True), listing)
