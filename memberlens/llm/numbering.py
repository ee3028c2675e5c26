"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def number_within(rows: DataFrame, group: list[str], key: list[str], name: str, buckets: int = BUCKETS) -> DataFrame:
    """Append ``name``: 0, 1, 2, ... within each combination of the ``group`` columns.

    ``key`` identifies a row; equal rows get different numbers in any order.
    A group is split into hash buckets of its keys, which are numbered apart
    and then moved up by the sizes of the buckets before them, so that a group
    with a third of all rows is spread over ``buckets`` tasks. NULL is a group
    of its own. ``rows`` is read twice: pass a stored table or a cheap scan.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    within = Window.partitionBy(*group, "_bucket").orderBy(*key)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        bucketed.groupBy(*group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*(F.col(c).alias(f"_of_{c}") for c in [*group, "_bucket"]), "_before")
    )
    numbered = bucketed.withColumn("_in_bucket", F.row_number().over(within) - 1)
    same: Column = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_bucket"]))
    return numbered.join(sizes, same).select(*rows.columns, (F.col("_in_bucket") + F.col("_before")).alias(name))
