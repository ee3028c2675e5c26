"""The birthday directory as an external text table of ``(id, birth_date)`` rows.

The files are comma-delimited text with no quoting, read the way a delimited
text table reads them: every line is a row (headers and blank lines too),
fields split at every comma, field 1 is ``id`` and field 2 ``birth_date``,
further fields are ignored and a missing field is NULL. ``\\N`` marks NULL.
``id`` must be a signed ASCII integer within int range, so a header line gives
a NULL id; ``birth_date`` is field 2 exactly as written.

The table is registered over the text data source with an explicit
location, so dropping it keeps the files; the field rules run as Spark
expressions when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.birthdays import parse_birth_date
from memberlens.functions.text import strict_int
from memberlens.sources.lines import ANY_AGE, number_lines

BIRTHDAY_TABLE = "birthday"
BIRTHDAY_TABLE_COMMENT = "Birthdays table"

# The text that stands for NULL in a field.
NULL_MARKER = "\\N"


def register_birthday_table(spark: SparkSession, location: str, name: str = BIRTHDAY_TABLE,
                            comment: str = BIRTHDAY_TABLE_COMMENT) -> bool:
    """Register external table ``name`` over the directory ``location`` unless it exists.

    An existing table is left unchanged. Returns whether a table was created.
    """
    if spark.catalog.tableExists(name):
        return False
    escaped = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (value STRING) USING text "
        f"OPTIONS (recursiveFileLookup 'true', lineSep '\\n') COMMENT '{comment}' LOCATION '{escaped}'"
    )
    return True


def birthday_fields(line: str | Column = "value") -> list[Column]:
    """``id`` and ``birth_date`` columns parsed from one text line, its final carriage return removed."""
    body = F.regexp_replace(F.col(line) if isinstance(line, str) else line, "\r\\z", "")
    parts = F.split(body, ",", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    birth_date = F.when(second != NULL_MARKER, second)
    return [strict_int(first).alias("id"), birth_date.alias("birth_date")]


def birthday_rows(text: DataFrame, *, header: bool = False, value: str = "value") -> DataFrame:
    """``(id, birth_date)`` rows of a text frame; with ``header`` line 1 of each file gives none."""
    if not header:
        return text.select(*birthday_fields(value))
    numbered = number_lines(text, value=value)
    return numbered.where(F.col("line_no") != 1).select(*birthday_fields("line"))


def read_birthday_table(spark: SparkSession, name: str = BIRTHDAY_TABLE, *, header: bool = False) -> DataFrame:
    """The rows of the external birthday table ``name``."""
    return birthday_rows(spark.table(name), header=header)


def birthday_text_stream(spark: SparkSession, path: str, **source_options: str) -> DataFrame:
    """``(id, birth_date)`` rows of birthday files as they land anywhere under ``path``, however old they are."""
    options = {"lineSep": "\n", "recursiveFileLookup": "true"} | ANY_AGE | source_options
    text = spark.readStream.format("text").options(**options).load(path)
    return text.select(*birthday_fields("value"))


def malformed_birthday_lines(text: DataFrame, *, header: bool = False, value: str = "value") -> DataFrame:
    """``(file, line_no, line, reason)`` for birthday lines that do not read as a full, valid row.

    ``reason`` is ``field_count`` when the line does not split into exactly two
    fields, else ``bad_id`` when field 1 is neither ``\\N`` nor a signed ASCII
    integer within int range, else ``bad_date`` when field 2 is neither ``\\N``
    nor a valid birth date (see :func:`memberlens.functions.birthdays.parse_birth_date`).
    Header lines and blank lines are reported like any other line; with
    ``header`` line 1 of each file is skipped. A final carriage return is
    ignored by the checks but kept in ``line`` when the text was read with
    ``keep_carriage_return``. Numbering splits large files across tasks
    without moving the lines (see :mod:`memberlens.sources.lines`).
    """
    parts = F.split(F.regexp_replace(F.col("line"), "\r\\z", ""), ",", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    bad_id = (first != NULL_MARKER) & strict_int(first).isNull()
    bad_date = (second != NULL_MARKER) & parse_birth_date(second).isNull()
    reason = (
        F.when(F.size(parts) != 2, F.lit("field_count"))
        .when(bad_id, F.lit("bad_id"))
        .when(bad_date, F.lit("bad_date"))
    )
    faulty = number_lines(text, value=value, only=lambda rows: rows.withColumn("reason", reason).where("reason is not null"))
    if header:
        faulty = faulty.where(F.col("line_no") != 1)
    return faulty.select("file", "line_no", "line", "reason")
