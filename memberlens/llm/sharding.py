"""Assign rows to shards by jump consistent hashing.

The jump hash needs no ring or lookup table: the shard follows from the key
and the number of shards alone. When one shard is appended, a row either stays
where it is or moves to the new shard, so only one row in ``shards + 1`` moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.numbering import number_within


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while len(active):
        with np.errstate(over="ignore"):
            state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[active] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        active, jump = active[jump < shards], jump[jump < shards]
        shard[active] = jump
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Jump-hash shard of a column of any type; NULL keys share one shard."""

    @F.pandas_udf("int")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(jump_hash(hashes.to_numpy(), shards), dtype="int32")

    return assign(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, grow: bool = False) -> DataFrame:
    """Append ``shard`` and ``slot``, the row's gapless position from 0 in its shard.

    With ``grow``, also append ``grown_shard``, the shard the row has once one
    more shard exists. The result depends on the keys and on ``shards`` only.
    Rows that repeat a key share its shard and get slots of their own.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    if grow:
        placed = placed.withColumn("grown_shard", shard_of(F.col(key), shards + 1))
    return number_within(placed, ["shard"], [key], "slot")


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place documents and list each one's size and checksum for the shard's manifest.

    ``size`` is the text's UTF-8 bytes plus 16 for the record header; a NULL
    text counts as empty. ``law`` is ``key``: the key decides, not sizes.
    """
    text = F.coalesce("text", F.lit(""))
    entries = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(entries, "doc_id", shards, grow=True)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
