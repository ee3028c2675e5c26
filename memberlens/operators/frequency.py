"""Key-agnostic frequency building blocks: count by key, attach a count, top-k.

Every count is a ``groupBy(key).agg(count)``, so Spark aggregates partially on
the map side before the shuffle. A hot key (one address or one day holding a
third of all rows) therefore costs one partial row per task, not a third of
the data in one task. Counts are attached with a left join to the aggregate
rather than a window, because a window would move every input row (and all
keyless rows) through one partition per key.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that does not occur in ``df``."""
    taken = {c.lower() for c in df.columns}
    while True:
        name = f"_{stem}_{next(_counter)}"
        if name.lower() not in taken:
            return name


def key_counts(df: DataFrame, key: Column, key_name: str, count_name: str, drop_null: bool = True) -> DataFrame:
    """``(key_name, count_name)`` rows: input rows per value of ``key``.

    With ``drop_null`` the NULL key is not counted and has no row; otherwise
    NULL keys form one group of their own.
    """
    keyed = df.select(key.alias(key_name))
    if drop_null:
        keyed = keyed.where(F.col(key_name).isNotNull())
    return keyed.groupBy(key_name).agg(F.count(F.lit(1)).alias(count_name))


def attach_frequency(
    df: DataFrame,
    key: Column,
    out: str,
    *,
    broadcast_counts: bool,
    counts_from: DataFrame | None = None,
) -> DataFrame:
    """Append ``out``: rows of ``counts_from`` (default ``df``) sharing this row's key.

    Rows without a key get 0; the result is never NULL. Every input row is
    kept, repeats included, because the count side is unique on its key.

    ``broadcast_counts`` may only be set by callers that can bound the number
    of distinct keys (for example 32 class C first octets or 2^24 /24
    networks); the big side then streams through a hash join without any
    shuffle. Otherwise Spark picks the join, and adaptive execution splits
    skewed partitions.
    """
    base = df if counts_from is None else counts_from
    key_col = fresh_name(df, "key")
    n_col = fresh_name(df, "n")
    counts = key_counts(base, key, key_col, n_col)
    if broadcast_counts:
        counts = F.broadcast(counts)
    keyed = df.withColumn(key_col, key)
    joined = keyed.join(counts, on=key_col, how="left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.coalesce(F.col(n_col), F.lit(0).cast("long")).alias(out),
    )


def top_k(counts: DataFrame, count_col: str, key_col: str, k: int, largest: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) counts, ties to the smaller key.

    Ties at the cut are cut. ``orderBy().limit()`` plans as
    ``TakeOrderedAndProject``: each task keeps its own k best rows and only
    those reach the final merge.
    """
    order = F.col(count_col).desc() if largest else F.col(count_col).asc()
    return counts.orderBy(order, F.col(key_col).asc()).limit(k)
