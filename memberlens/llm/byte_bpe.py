"""Byte-level BPE in SQL: recursive queries contract words to tokens, ordered aggregation turns tokens back to bytes.

Each task keeps an embedded DuckDB database with the vocabulary and its merge
table. A word enters as one row per byte. Each turn of the recursive query
joins neighbouring rows with the merge table and contracts the leftmost pair of
the lowest rank in every word, until no pair is left to merge.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.tokens import SPLIT_PATTERN, default_vocabulary, read_vocabulary

#: Bytes of new words contracted by one query, and characters of text or tokens handled at a time.
PART = 1 << 18
#: Bytes of known words that a task keeps.
KNOWN = 1 << 22
#: Characters from which a word counts as long.
LONG = 64

VOCABULARY_SQL = """
CREATE TABLE vocabulary AS SELECT id, letters FROM read_tokens;
CREATE TABLE merges AS
SELECT a.id AS first, b.id AS second, v.id AS merged
FROM (SELECT *, unnest(range(1, length(letters))) AS cut FROM vocabulary) v
JOIN vocabulary a ON a.letters = left(v.letters, v.cut)
JOIN vocabulary b ON b.letters = substr(v.letters, v.cut + 1);
"""

# One turn merges the leftmost pair of the lowest rank in every word. A word's last turn holds its tokens.
CONTRACT_SQL = """
WITH RECURSIVE tokens(turn, word, place, id) AS (
    SELECT 0, word, place, id FROM read_letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT t.*, m.merged, (m.merged::BIGINT << 36) + t.place AS pair
            FROM (
                SELECT *, lead(id) OVER w AS next_id, lead(word) OVER w AS next_word, lead(place) OVER w AS next_place
                FROM tokens WINDOW w AS (ORDER BY place)
            ) t
            LEFT JOIN merges m ON m.first = t.id AND m.second = t.next_id AND t.next_word = t.word
        ),
        lowest AS (SELECT word, min(pair) AS best, arg_min(next_place, pair) AS gone FROM pairs WHERE pair IS NOT NULL GROUP BY word)
        SELECT turn + 1, word, place, CASE WHEN pair = best THEN merged ELSE id END
        FROM pairs JOIN lowest USING (word) WHERE place <> gone
    )
)
SELECT word, id FROM tokens JOIN (SELECT word, max(turn) AS turn FROM tokens GROUP BY word) USING (word, turn) ORDER BY place
"""

# The same for long words, such as runs of spaces: one turn merges all pairs of the lowest rank from left to right.
# That gives the same tokens, because a merge of one rank never makes a pair of a lower one. Such pairs
# overlap only in runs of equal tokens, where every other one counts.
CONTRACT_LONG_SQL = """
WITH RECURSIVE tokens(turn, word, place, id) AS (
    SELECT 0, word, place, id FROM read_letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT t.*, m.merged
            FROM (SELECT *, lead(id) OVER w AS next_id, lead(word) OVER w AS next_word FROM tokens WINDOW w AS (ORDER BY place)) t
            LEFT JOIN merges m ON m.first = t.id AND m.second = t.next_id AND t.next_word = t.word
        ),
        lowest AS (SELECT word, min(merged) AS best FROM pairs WHERE merged IS NOT NULL GROUP BY word),
        ranked AS (SELECT *, coalesce(merged = best, false) AS hit, row_number() OVER (ORDER BY place) AS n FROM pairs JOIN lowest USING (word)),
        runs AS (SELECT *, n - max(CASE WHEN hit THEN 0 ELSE n END) OVER (ORDER BY place) AS in_run FROM ranked)
        SELECT turn + 1, word, place, CASE WHEN in_run % 2 = 1 THEN merged ELSE id END
        FROM (SELECT *, lag(in_run, 1, 0) OVER (ORDER BY place) AS run_before FROM runs) WHERE run_before % 2 = 0
    )
)
SELECT word, id FROM tokens JOIN (SELECT word, max(turn) AS turn FROM tokens GROUP BY word) USING (word, turn) ORDER BY place
"""

DECODE_SQL = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM read_ids JOIN vocabulary USING (id) GROUP BY text
"""


class Codec:
    """Encodes words and decodes ids by the ranks of a vocabulary file. Bytes are held as the first 256 characters."""

    def __init__(self, ranks: bytes):
        import duckdb

        pairs = [line.split() for line in ranks.splitlines() if line]
        tokens = pd.DataFrame({"id": [int(rank) for _, rank in pairs], "letters": [base64.b64decode(t).decode("latin-1") for t, _ in pairs]})
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
        self.database.register("read_tokens", tokens)
        self.database.execute(VOCABULARY_SQL)
        single = tokens[tokens["letters"].str.len() == 1]
        self.letter = np.zeros(256, dtype=np.int32)
        self.letter[[ord(x) for x in single["letters"]]] = single["id"]
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _contract(self, words: list[str], query: str) -> None:
        written = [word.encode() for word in words]
        sizes = np.array([len(x) for x in written])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        letters = self.letter[np.frombuffer(b"".join(written), dtype=np.uint8)]
        self.database.register("read_letters", pa.table({"word": word, "place": np.arange(len(word)), "id": letters}))
        found = self.database.execute(query).fetchnumpy()
        ends = np.searchsorted(found["word"], np.arange(len(words) + 1))
        ids = found["id"].astype("<i4")
        self.known |= {text: ids[start:end].tobytes() for text, start, end in zip(words, ends, ends[1:], strict=False)}
        self.held += int(sizes.sum())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers."""
        split = [_split(text) for text in texts]
        if self.held > KNOWN:
            self.known, self.held = {}, 0
        new = list(dict.fromkeys(word for words in split for word in words if word not in self.known))
        for query, words in ((CONTRACT_SQL, [w for w in new if len(w) < LONG]), (CONTRACT_LONG_SQL, [w for w in new if len(w) >= LONG])):
            for part in _parts([len(word) for word in words]):
                self._contract(words[part], query)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        rows = pa.table({"text": text, "place": np.arange(len(text), dtype=np.int32), "id": ids.flatten()})
        self.database.register("read_ids", rows)
        found = dict(self.database.execute(DECODE_SQL).fetchall())
        return [found.get(at, "").encode("latin-1") for at in range(len(ids))]


def _split(text: str) -> list[str]:
    return _pattern().findall(text)


@cache
def _pattern() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@cache
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _parts(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring rows of about ``PART`` together; a larger row is a part of its own."""
    start, total = 0, 0
    for at, size in enumerate(sizes):
        if total and total + size > PART:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of each row: its whole text under a byte-level vocabulary, without special tokens.

    ``vocabulary`` is the path of a rank file. A NULL or empty text has no
    tokens, and the name of a special token is ordinary text. Repeated rows are
    encoded as often as they occur.
    """
    ranks = read_vocabulary(documents.sparkSession, vocabulary or default_vocabulary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for part in _parts([len(text) for text in texts]):
                found = codec.encode(texts[part])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], ids], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Append ``decoded``, the bytes that ``token_ids`` stand for, to ``doc_id`` and ``token_ids``."""
    ranks = read_vocabulary(encoded.sparkSession, vocabulary or default_vocabulary())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in _parts(batch.column("token_ids").value_lengths().fill_null(0).to_pylist()):
                rows = batch[part]
                decoded = pa.array(codec.decode(rows.column("token_ids")), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded binary")


def round_trip(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Digests that show what each text was encoded to and what its tokens decode to.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the
    decimal ids joined by spaces and ``decoded_sha256`` of the decoded bytes.
    """
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encode_texts(documents, vocabulary), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
