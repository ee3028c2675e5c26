"""Brute-force, single-process readings of feed lines, written from the reading rules.

They work on (file, line_no, line) rows directly (no files, no Spark) and
serve as the expected results for the Spark readers.
"""

from __future__ import annotations

import csv
import re

import pandas as pd

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT = re.compile(r"[+-]?[0-9]+")


def strict_int(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def _blank(line: str) -> bool:
    return all(ord(c) <= 0x20 for c in line)


def _files(lines: pd.DataFrame):
    ordered = lines.sort_values(["file", "line_no"])
    for name, group in ordered.groupby("file", sort=True):
        yield name, list(zip(group["line_no"].tolist(), group["line"].tolist()))


def _strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def member_data_lines(lines: pd.DataFrame):
    """(file, line_no, raw line, fields) for every data line of the users feed."""
    for name, rows in _files(lines):
        header_seen = False
        for line_no, raw in rows:
            line = _strip_cr(raw)
            if _blank(line):
                continue
            if not header_seen:
                header_seen = True
                continue
            yield name, line_no, raw, next(csv.reader([line]))


def member_scan(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for _, _, _, fields in member_data_lines(lines):
        cells = [(f if f != "" else None) for f in fields[:5]] + [None] * max(0, 5 - len(fields))
        email, posts, year, referred, ip = cells
        out.append((email, strict_int(posts), strict_int(year), referred, ip))
    return out


def member_malformed(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for name, line_no, raw, fields in member_data_lines(lines):
        if len(fields) != 5:
            out.append((name, line_no, raw, "field_count"))
        elif any(f != "" and strict_int(f) is None for f in (fields[1], fields[2])):
            out.append((name, line_no, raw, "bad_number"))
    return out


def birthday_rows(lines: pd.DataFrame, header: bool = False) -> list[tuple]:
    out = []
    for _, rows in _files(lines):
        for line_no, raw in rows:
            if header and line_no == 1:
                continue
            parts = _strip_cr(raw).split(",")
            first = parts[0]
            second = parts[1] if len(parts) > 1 else None
            out.append((strict_int(first) if first != "\\N" else None, None if second == "\\N" else second))
    return out


def feed_files(lines: pd.DataFrame) -> list[tuple]:
    """(file, path_date, arrived_at to the millisecond, days_late, lines, data_lines, duplicate_of) per file."""
    import datetime as dt

    rows = []
    arrived = lines.groupby("file")["arrived_at"].min()
    content = {}
    for name, file_rows in _files(lines):
        stamp = pd.Timestamp(arrived[name]).floor("ms").to_pydatetime()
        match = re.search(r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", name)
        day = dt.date.fromisoformat(match.group(1)) if match else None
        data, header_seen = 0, False
        for _, raw in file_rows:
            if _blank(_strip_cr(raw)):
                continue
            if header_seen:
                data += 1
            header_seen = True
        rows.append([name, day, stamp, (stamp.date() - day).days if day else None, len(file_rows), data])
        content.setdefault(tuple(file_rows), []).append((stamp, name))
    first = {}
    for copies in content.values():
        original = min(copies)[1]
        for _, name in copies:
            first[name] = None if name == original else original
    return [tuple(r + [first[r[0]]]) for r in rows]
