"""Structured Streaming jobs over landing folders, restartable from their checkpoints."""

from memberlens.streaming.jobs import (
    birthday_reports_from_streams,
    enrichment_batch_writer,
    stream_birthday_day_counts,
    stream_member_enrichment,
    stream_prefix24_counts,
    stream_top_birthdays,
    stream_upcoming_birthdays,
    stream_users_into_table,
)

__all__ = [
    "birthday_reports_from_streams",
    "enrichment_batch_writer",
    "stream_birthday_day_counts",
    "stream_member_enrichment",
    "stream_prefix24_counts",
    "stream_top_birthdays",
    "stream_upcoming_birthdays",
    "stream_users_into_table",
]
