"""Settle what repeated and late deliveries of the line feeds say about a person or member.

The inputs are feed lines as ``(file, line_no, line, arrived_at)``, each line
once. Results depend on what was delivered, not on the order of processing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.birthdays import parse_birth_date
from memberlens.operators.birthdays import AsOf, upcoming_birthday_rows
from memberlens.operators.members import DEFAULT_MIN_POSTS
from memberlens.sources.birthday_text import birthday_fields
from memberlens.sources.lines import BLANK_LINE
from memberlens.sources.member_csv import member_cells

DELIVERY = ("arrived_at", "file", "line_no")
VALUES = ("numPosts", "yearSignup", "referred", "ipAddress")
BELIEF_COLUMNS = (
    "email STRING, valid_from DATE, valid_to DATE, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING, "
    "known_from TIMESTAMP_NTZ, known_to TIMESTAMP_NTZ"
)
BELIEF_TYPES = (pa.string(), *[pa.date32()] * 2, *[pa.int32()] * 2, *[pa.string()] * 2, *[pa.timestamp("us")] * 2)


def birth_date_per_person(lines: DataFrame) -> DataFrame:
    """``(id, birth_date, n_dates)`` per person id of the birthday feed.

    ``birth_date`` is the valid date delivered last, NULL when there is none;
    ``n_dates`` counts the different valid dates, so more than 1 is a conflict.
    Repeated dates of a person are merged before the persons are settled.
    """
    rows = lines.select(*DELIVERY, *birthday_fields("line")).where(F.col("id").isNotNull())
    dated = rows.withColumn("birth_date", parse_birth_date("birth_date"))
    per_date = dated.groupBy("id", "birth_date").agg(F.max(F.struct(*DELIVERY)).alias("last"))
    valid = F.when(F.col("birth_date").isNotNull(), F.struct("last", "birth_date"))
    settled = per_date.groupBy("id").agg(F.max(valid).alias("settled"), F.count("birth_date").alias("n_dates"))
    return settled.select("id", F.col("settled.birth_date").alias("birth_date"), "n_dates")


def path_day(file: str = "file") -> Column:
    """The date right after the first ``dt=`` of a path; NULL when no real date stands there."""
    after = F.get(F.split(F.col(file), "dt=", 2), F.lit(1))
    return F.try_to_date(F.regexp_extract(after, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd")


def member_deliveries(lines: DataFrame) -> DataFrame:
    """The rows of the users feed's lines with where they came from, without headers and blank lines."""
    content = lines.where(~F.col("line").rlike(BLANK_LINE))
    headers = content.groupBy("file").agg(F.min("line_no").alias("line_no"))
    data = content.join(headers, ["file", "line_no"], "left_anti")
    return data.select(*DELIVERY, *member_cells("line"))


def _dated(deliveries: DataFrame) -> DataFrame:
    """Append ``valid_from``, the day a row speaks of; rows without a day or an e-mail are left out."""
    return deliveries.withColumn("valid_from", path_day()).where("valid_from is not null and email is not null")


def member_versions(lines: DataFrame) -> DataFrame:
    """Each member's values with the days they held, from all deliveries of the users feed.

    A line counts for the day in its file's path, however late it arrived; of
    an e-mail's lines for one day the one delivered last counts. A version
    starts (``valid_from``) where a value differs from the day before it and
    ends (``valid_to``) where the next starts. Lines without a day or an e-mail
    are left out. The window sees at most one row per e-mail and day.
    """
    daily = _dated(member_deliveries(lines)).groupBy("email", "valid_from").agg(F.max(F.struct(*DELIVERY, *VALUES)).alias("last"))
    daily = daily.select("email", "valid_from", F.struct(*(F.col(f"last.{v}").alias(v) for v in VALUES)).alias("held"))
    by_day = Window.partitionBy("email").orderBy("valid_from")
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(by_day))
    versions = daily.withColumn("changed", changed).where("changed")
    return versions.select("email", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "held.*")


def _versions(held: dict[_dt.date, tuple]) -> Iterator[tuple]:
    """``(valid_from, valid_to, *values)`` of one member from the values held on each delivered day."""
    start = None
    for day in sorted(held):
        if start is None or held[day] != held[start]:
            if start is not None:
                yield start, day, *held[start]
            start = day
    if start is not None:
        yield start, None, *held[start]


def _revisions(rows: Iterator[dict]) -> Iterator[tuple]:
    """Each version with the period in which it was believed, from rows sorted by e-mail and arrival.

    Keeps one member's days and open versions at a time, however many rows the member has.
    """
    for email, of_member in groupby(rows, key=itemgetter("email")):
        held: dict[_dt.date, tuple] = {}
        known: dict[tuple, _dt.datetime] = {}
        for moment, arrived in groupby(of_member, key=itemgetter("arrived_at")):
            changes = {row["valid_from"]: tuple(row[v] for v in VALUES) for row in arrived}
            if all(day in held and held[day] == values for day, values in changes.items()):
                continue
            held |= changes
            now = set(_versions(held))
            for version in known.keys() - now:
                yield email, *version, known.pop(version), moment
            known |= dict.fromkeys(now - known.keys(), moment)
        for version, since in known.items():
            yield email, *version, since, None


def member_beliefs(deliveries: DataFrame) -> DataFrame:
    """What was believed about each member at every moment, as files arrived.

    ``deliveries`` are rows as of :func:`member_deliveries`. The result holds
    the versions that :func:`member_versions` gives for what had arrived by
    some moment, each with the period ``known_from`` to ``known_to`` in which it
    gave exactly that version; ``known_to`` is NULL while it still does. A late file
    or a correction ends the versions it contradicts, and one that comes back
    gets a second row. Rows that arrive together count together.

    A member's rows are first reduced to one per day and arrival, then read in
    order of arrival, with only the member's days in memory.
    """
    names = [column.split()[0] for column in BELIEF_COLUMNS.split(", ")]
    dated = _dated(deliveries).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    latest = dated.groupBy("email", "valid_from", "arrived_at").agg(F.max(F.struct("file", "line_no", *VALUES)).alias("last"))
    latest = latest.select("email", "arrived_at", "valid_from", *(F.col(f"last.{v}").alias(v) for v in VALUES))

    def revise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _revisions(row for batch in batches for row in batch.to_pylist())
        while part := list(islice(found, 10_000)):
            columns = (pa.array(values, kind) for values, kind in zip(zip(*part, strict=True), BELIEF_TYPES, strict=True))
            yield pa.RecordBatch.from_arrays(list(columns), names)

    return latest.repartition("email").sortWithinPartitions("email", "arrived_at").mapInArrow(revise, BELIEF_COLUMNS)


def birthday_greetings(people: DataFrame, links: DataFrame, members: DataFrame, as_of: AsOf = None,
                       threshold: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """Members with an upcoming birthday and what they do now, one row per person and e-mail.

    ``people`` are settled birth dates (:func:`birth_date_per_person`),
    ``links`` says who uses which e-mail (``person_id``, ``email``), and
    ``members`` are member versions (:func:`member_versions`), of which the one
    that still holds counts. Links with a NULL, and people or e-mails that the
    other tables lack, give no row.
    """
    upcoming = upcoming_birthday_rows(people.select("id", "birth_date"), as_of).select("id", "birth_date")
    used = links.select(F.col("person_id").alias("id"), "email").where("id is not null and email is not null").distinct()
    current = members.where("valid_to is null").select("email", "numPosts", "yearSignup")
    return upcoming.join(used, "id").join(current, "email").select(
        upcoming["id"], "email", "birth_date", F.date_format("birth_date", "MM-dd").alias("month_day"), "numPosts", "yearSignup",
        F.coalesce(F.col("numPosts") >= threshold, F.lit(False)).alias("high_posts"),
    )


def delivery_gaps(feeds: dict[str, DataFrame], gap: _dt.timedelta = _dt.timedelta(hours=12)) -> DataFrame:
    """When each feed delivered files and how long it was silent before, one row per burst of deliveries.

    ``feeds`` names the feeds' line tables. A file arrives with its first line;
    one that arrives more than ``gap`` after the file before it starts a new
    burst. ``(feed, started_at, ended_at, files, lines, silent_since)``.

    Files of one time slot as long as ``gap`` always share a burst, so they are
    counted per slot first. Bursts are then found over slots, whose number
    depends on the time covered and not on the files delivered.
    """
    per_feed = [lines.select(F.lit(name).alias("feed"), "file", F.col("arrived_at").cast("timestamp_ntz")) for name, lines in feeds.items()]
    lines = per_feed[0]
    for other in per_feed[1:]:
        lines = lines.union(other)
    files = lines.groupBy("feed", "file").agg(F.min("arrived_at").alias("at"), F.count(F.lit(1)).alias("lines"))
    micros = lambda at: F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), at)
    length = gap // _dt.timedelta(microseconds=1)
    slots = files.groupBy("feed", F.floor(micros(F.col("at")) / length).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
    in_order = Window.partitionBy("feed").orderBy("slot")
    new = micros(F.col("first")) - micros(F.lag("last").over(in_order)) > length
    bursts = slots.withColumn("new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("burst", F.sum("new").over(in_order))
    bursts = bursts.groupBy("feed", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("files").alias("files"), F.sum("lines").alias("lines"))
    silent = F.lag("ended_at").over(Window.partitionBy("feed").orderBy("burst"))
    return bursts.select("feed", "started_at", "ended_at", "files", "lines", silent.alias("silent_since"))
