"""Pack documents into fixed-length token sequences by harmonic classes.

A piece whose length lies in (C/(k+1), C/k] belongs to class k, and exactly k
such pieces fill a sequence of C tokens. Sequences are therefore formed by
counting within a class, which workers do without seeing each other's pieces.
Documents are first cut so that each piece nearly fills its share of a
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.numbering import number_within
from memberlens.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder, read_vocabulary
from memberlens.sources.workspace import store

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, tokens binary"
#: Documents whose pieces are handed on at once.
DOCUMENTS = 1024


def piece_lengths(tokens: int, capacity: int, least_fill: float) -> list[int]:
    """Cut ``tokens`` into lengths that each fill ``least_fill`` of their share or more.

    The rest of a document stays whole if it fills its class's share well
    enough; otherwise the largest share C/k that fits is cut off it.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        piece = rest if rest >= least_fill * (capacity // k) else capacity // (k + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


def token_pieces(documents: DataFrame, capacity: int, least_fill: float, vocabulary: str) -> DataFrame:
    """Tokenize whole documents and cut them; one row per piece.

    ``tokens`` holds its little-endian ids, in 16 bits each if all fit and else in 32. ``ids_crc32`` is the checksum of 32-bit ids.
    """
    ranks = read_vocabulary(documents.sparkSession, vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(ranks.value)
        for part in (batch.iloc[at : at + DOCUMENTS] for batch in batches for at in range(0, len(batch), DOCUMENTS)):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                ids = ids_of(text)
                lengths = piece_lengths(len(ids), capacity, least_fill)
                for start, length in zip(np.cumsum([0, *lengths[:-1]]), lengths, strict=True):
                    piece = ids[start : start + length]
                    held = piece.astype("<u2") if piece.max() < 1 << 16 else piece
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), held.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "tokens"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def _first_fit(capacity: int):
    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start", "_rank"], ascending=[False, True, True, True])
        room, bins = [], []
        for length in pieces["length"]:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            bins.append(at)
        return pieces.assign(_bin=bins)

    return fill


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Append ``sequence_id`` and the gapless ``offset`` within it to pieces of 1 to ``capacity`` tokens.

    ``pieces`` holds ``doc_id``, ``start`` and ``length``; it is read several times. Each class
    leaves less than one sequence over. Those leftovers, at most
    ``2 * sqrt(capacity)`` sequences whatever the corpus size, are packed
    together by first fit.
    """
    classed = pieces.withColumn("_class", F.expr(f"{capacity} div length"))
    ranked = number_within(classed, ["_class"], ["doc_id", "start"], "_rank")
    full = classed.groupBy("_class").agg(F.expr("count(1) div _class * _class").alias("_full"))
    ranked = store(ranked.join(F.broadcast(full), "_class"), "pieces")
    counted = ranked.where("_rank < _full").withColumn("_bin", F.expr("_rank div _class"))
    left = ranked.where("_rank >= _full").withColumn("_bin", F.lit(0).cast("long"))
    left = left.groupBy("_bin").applyInPandas(_first_fit(capacity), left.schema).withColumn("_class", F.lit(0).cast("long"))
    placed = counted.unionByName(left).withColumn("sequence_id", F.col("_bin") * (capacity + 1) + F.col("_class"))
    order = Window.partitionBy("sequence_id").orderBy("_rank", "length", "doc_id", "start")
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(before, F.lit(0)).alias("offset"))


def pack_documents(
    documents: DataFrame, capacity: int = 2048, least_fill: float = 0.96, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize documents and place every token in exactly one sequence of ``capacity`` tokens.

    One row per piece: its document, first token (``start``), ``length``,
    checksum of its ids, the document's token count, its sequence, its
    offset there and its ``tokens``, held as :func:`token_pieces` says. A NULL or empty text is one end token. Documents
    repeated in the input are packed as often as they occur.
    """
    pieces = token_pieces(documents, capacity, least_fill, vocabulary or default_vocabulary())
    pieces = store(pieces.withColumn("_piece", F.monotonically_increasing_id()), "tokens", compression="zstd")
    # Places are found without the tokens, which then move once.
    placed = assign_sequences(pieces.drop("tokens"), capacity).join(pieces.select("_piece", "tokens"), "_piece")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tokens")


def _wide(piece: Column) -> Column:
    """The ``tokens`` of a piece in 32 bits each."""
    filled = F.unhex(F.regexp_replace(F.hex(piece["tokens"]), "(?<id>.{4})", "${id}0000"))
    return F.when(F.octet_length(piece["tokens"]) < 4 * piece["length"], filled).otherwise(piece["tokens"])


def join_pieces(packed: DataFrame, capacity: int = 2048) -> DataFrame:
    """The sequences that packed pieces make up, ready for training: ``sequence_id``, ``tokens`` and ``pieces``.

    ``tokens`` holds ``capacity`` little-endian 32-bit ids, filled up with end
    tokens. ``pieces`` tells, by offset, which part of which document lies where.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "tokens")
    held = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("held"))
    tokens = F.aggregate("held", F.lit(b""), lambda joined, p: F.concat(joined, _wide(p)))
    end = F.lit(END_OF_DOCUMENT.to_bytes(4, "little"))
    places = F.transform("held", lambda p: p.dropFields("tokens"))
    return held.select("sequence_id", F.rpad(tokens, F.lit(4 * capacity), end).alias("tokens"), places.alias("pieces"))
