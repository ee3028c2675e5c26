"""The key-agnostic frequency core: counts, attached frequencies with and without broadcast, top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from memberlens.operators.frequency import attach_frequency, key_counts, top_k


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_attach_frequency_broadcast_and_shuffle_agree(spark):
    # Made-up rows: a hot key, repeats and NULL keys.
    df = spark.createDataFrame(
        [("hot", 1)] * 6 + [("a", 2), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k STRING, v INT"
    )
    broadcast = attach_frequency(df, F.col("k"), "n", broadcast_counts=True)
    shuffled = attach_frequency(df, F.col("k"), "n", broadcast_counts=False)
    assert _rows(broadcast) == _rows(shuffled)
    got = {(r.k, r.v): r.n for r in broadcast.collect()}
    assert got[("hot", 1)] == 6 and got[("a", 2)] == 2 and got[("b", 3)] == 1
    assert got[(None, 4)] == 0 and got[(None, 5)] == 0
    assert broadcast.count() == df.count()


def test_key_counts_null_handling(spark):
    df = spark.createDataFrame([("x",), (None,), (None,)], "k STRING")
    assert _rows(key_counts(df, F.col("k"), "k", "n")) == [("x", 1)]
    assert _rows(key_counts(df, F.col("k"), "k", "n", drop_null=False)) == [("x", 1), (None, 2)]


def test_top_k_cuts_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 1)], "key STRING, n BIGINT")
    assert [tuple(r) for r in top_k(counts, "n", "key", 2).collect()] == [("a", 5), ("b", 5)]
    assert [tuple(r) for r in top_k(counts, "n", "key", 2, largest=False).collect()] == [("d", 1), ("a", 5)]
