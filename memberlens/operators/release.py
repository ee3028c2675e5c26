"""Member activity for outsiders, without figures about small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.network import prefix24_code
from memberlens.operators.members import DEFAULT_MIN_POSTS
from memberlens.sources.workspace import store

#: Bits dropped from a /24 network's number, and how the wider range is written.
RANGES = (
    (0, "concat_ws('.', pool div 65536, pool div 256 % 256, pool % 256) || '.0/24'"),
    (8, "concat_ws('.', pool div 256, pool % 256) || '.0.0/16'"),
    (16, "pool || '.0.0.0/8'"),
)


def members_release(df: DataFrame, k: int = 20, threshold: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """``(yearSignup, network, members, high_posters)`` for groups of at least ``k`` distinct e-mails.

    The rows of a sign-up year are pooled by /24 network. Pools that are too
    small are pooled again by /16 and then by /8 network, and what remains of
    the year, rows without a network included, becomes the pool ``*``. Each row
    counts in one pool at most; a last pool that is still too small is withheld.
    ``high_posters`` counts the e-mails with ``threshold`` posts or more on a
    row of the pool. Rows without an e-mail are left out; a NULL year is a year
    of its own. Runs jobs when called.
    """
    high = F.coalesce(F.max(F.col("numPosts") >= threshold), F.lit(False)).alias("high")
    rows = df.where("email is not null").groupBy("yearSignup", prefix24_code("ipAddress").alias("network"), "email").agg(high)
    rest = store(rows, "release")
    published = []
    for bits, written in (*RANGES, (None, "'*'")):
        pooled = rest.withColumn("pool", F.lit(-1) if bits is None else F.shiftright("network", bits))
        # An e-mail may have rows in several networks of a pool.
        people = pooled.where("pool is not null").groupBy("yearSignup", "pool", "email").agg(F.max("high").alias("high"))
        pools = people.groupBy("yearSignup", "pool").agg(F.count(F.lit(1)).alias("members"), F.count_if("high").alias("high_posters"))
        pools = store(pools.where(F.col("members") >= k), "release")
        published.append(pools.select("yearSignup", F.expr(written).alias("network"), "members", "high_posters"))
        if bits is not None:
            known = pools.select(F.col("yearSignup").alias("_year"), F.col("pool").alias("_pool"))
            same = F.col("yearSignup").eqNullSafe(F.col("_year")) & (F.col("pool") == F.col("_pool"))
            rest = store(pooled.join(known, same, "left_anti").drop("pool"), "release")
    out = published[0]
    for pools in published[1:]:
        out = out.union(pools)
    return out
