"""Hashed word shingles of texts, computed for a batch of texts at a time.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes hashed at once; texts longer than this are cut at white space.
CHUNK = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def text_id() -> Column:
    """What tells the ``text`` of a row from others, where ``doc_id`` is missing or repeated."""
    return F.unhex(F.sha2("text", 256)).alias("text_id")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LETTER[_SPACE] = 0
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: bytes, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of UTF-8 text, or of its first ``prefix`` bytes."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    data = np.frombuffer(text, dtype=np.uint8)
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and not _SPACE[data[end : end + CHUNK]].any():
            end += CHUNK
        if end < len(data):
            end += int(np.argmax(_SPACE[data[end : end + CHUNK]]))
        part = data[at:end]
        inside = ~_SPACE[part]
        start = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(start):
            letters = _LETTER[part]
            if prefix is not None:
                place = np.arange(start[0], len(part)) - np.repeat(start, np.diff(start, append=len(part)))
                letters[start[0] :][place >= prefix] = 0
            sums = np.add.reduceat(letters * _powers(_STEP, len(part)), start)
            hashes.append(mix(sums * _powers(_BACK, len(part))[start]))
            starts.append(start + at)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _joined(texts: list[str | None]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined by line feeds into parts of about ``CHUNK`` bytes, with where each text starts."""
    parts, length = [], 0
    for at, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "replace"))
        length += len(parts[-1]) + 1
        if length >= CHUNK or at == len(texts) - 1:
            yield b"\n".join(parts), np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
            parts, length = [], 0


def words_by_text(texts: list[str | None], prefix: int | None = None) -> Iterator[np.ndarray]:
    """Hashes of the words of each text, or of their first ``prefix`` bytes, in order."""
    for joined, begins in _joined(texts):
        starts, hashes = word_hashes(joined, prefix)
        yield from np.split(hashes, np.searchsorted(starts, begins[1:]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        runs = mix(runs * _STEP + words[at : len(words) - size + 1 + at])
    return np.unique(runs)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    return (shingle_set(words, size) for words in words_by_text(texts))
