"""Write token sequences in a shuffled training order that can be resumed at any position.

A keyed Feistel network permutes the numbers 0 to n - 1 without a table:
each sequence computes its own slot. Shards hold a fixed number of slots of a
fixed number of bytes, so the place of slot ``s`` is known from ``s`` alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.shingles import mix
from memberlens.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder, read_vocabulary
from memberlens.sources.workspace import store

ROUNDS = 4
#: All ids of the vocabulary fit 16 bits.
TOKEN = np.dtype("<u2")
#: Shards written to one file.
FILE_BYTES = 64 << 20
#: Bytes of shards that a task writes or reads at once.
ROW_GROUP = 16 << 20


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Distinct slots, 0 to ``count - 1``, of distinct numbers in the same range.

    The network permutes the next power of four; numbers that land beyond
    ``count`` are sent through it again until they land inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots = numbers.astype(np.uint64)
    open_ = np.arange(len(slots))
    while len(open_):
        left, right = slots[open_] >> half, slots[open_] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[open_] = (left << half) | right
        open_ = open_[slots[open_] >= count]
    return slots.astype(np.int64)


def token_sequences(documents: DataFrame, length: int, vocabulary: str) -> DataFrame:
    """Documents' tokens, each closed by an end token, joined and cut every ``length``.

    One row per sequence: the input ``split`` it comes from, its ``number``
    there and its ``tokens``. The last one of a split is filled up with end
    tokens.
    """
    ranks = read_vocabulary(documents.sparkSession, vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, split = encoder(ranks.value), TaskContext.get().partitionId()
        rest, number = np.empty(0, TOKEN), 0
        for batch in batches:
            stream = np.concatenate([rest, *(ids_of(text).astype(TOKEN) for text in batch["text"])])
            whole = len(stream) // length
            rows = [stream[at * length : (at + 1) * length].tobytes() for at in range(whole)]
            yield pd.DataFrame({"split": split, "number": range(number, number + whole), "tokens": rows})
            rest, number = stream[whole * length :], number + whole
        if len(rest):
            last = np.full(length, END_OF_DOCUMENT, TOKEN)
            last[: len(rest)] = rest
            yield pd.DataFrame({"split": [split], "number": [number], "tokens": [last.tobytes()]})

    return documents.select("text").mapInPandas(cut, "split int, number long, tokens binary")


def training_shards(
    documents: DataFrame, length: int = 2048, shard_sequences: int = 1024, key: int = 1, vocabulary: str | None = None
) -> DataFrame:
    """Write the shards and return them read back, one row each: ``shard``, ``first_slot``, ``sequences`` and ``data``.

    Each task writes a range of neighbouring shards as one file below the
    session's shared folder. ``data`` holds the shard's sequences in slot order, ``length`` 16-bit
    little-endian ids each. All shards but the last hold ``shard_sequences``.
    NULL and empty texts are one end token; no documents give no shards.
    """
    made = store(token_sequences(documents, length, vocabulary or default_vocabulary()), "sequences", compression="zstd")
    count = made.count()
    per_split = made.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    firsts = per_split.select("split", F.coalesce(before, F.lit(0)).alias("first"))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, key))

    placed = made.join(F.broadcast(firsts), "split").select(slot(F.col("first") + F.col("number")).alias("slot"), "tokens")
    placed = placed.withColumn("shard", F.expr(f"slot div {shard_sequences}"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = None, []
        for batch in batches:
            for at, tokens in zip(batch["shard"], batch["tokens"], strict=True):
                if at != shard and held:
                    yield whole(shard, held)
                    held = []
                shard = at
                held.append(tokens)
        if held:
            yield whole(shard, held)

    def whole(shard: int, held: list[bytes]) -> pd.DataFrame:
        row = (shard, shard * shard_sequences, len(held), b"".join(held))
        return pd.DataFrame([row], columns=["shard", "first_slot", "sequences", "data"])

    files = max(1, -(-count * length * TOKEN.itemsize // FILE_BYTES))
    ranged = placed.repartitionByRange(files, "shard").sortWithinPartitions("slot")
    shards = ranged.mapInPandas(join, "shard long, first_slot long, sequences int, data binary")
    return store(shards, "shards", compression="zstd", row_group=ROW_GROUP)


def read_from(shards: DataFrame, slot: int, length: int = 2048) -> Iterator[np.ndarray]:
    """Sequences from ``slot`` on in training order, fetching one shard at a time.

    Every shard but the last holds as many slots as the first, so the slot gives
    the shard, and only the files that hold it are read.
    """
    first = shards.where("shard = 0").select("sequences").first()
    at, last = (slot // first.sequences, shards.agg(F.max("shard")).first()[0]) if first else (0, -1)
    while at <= last:
        row = shards.where(F.col("shard") == at).select("first_slot", "data").first()
        yield from np.frombuffer(row.data, TOKEN).reshape(-1, length)[max(0, slot - row.first_slot) :]
        at += 1
