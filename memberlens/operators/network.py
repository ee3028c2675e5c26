"""Address keys and address frequencies of members.

Two grouping keys are derived from ``ipAddress`` (see
:mod:`memberlens.functions.network`): the class C first octet (at most 32
values) and the /24 network (at most 2^24 values). Because both key domains
are bounded, their count tables have a proven size and are broadcast into the
join with the member rows: the wide member rows (referral lists reach tens of
kilobytes) never cross a shuffle, and a hot address (a shared gateway on a
tenth of all rows) is just one more hash-table probe.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.network import class_c_octet, prefix24, prefix24_code, prefix24_from_code
from memberlens.operators.frequency import attach_frequency, fresh_name, key_counts

IP = "ipAddress"

# Networks that the frequent-items sketch keeps; any other has less than 0.001 of all rows.
TRACKED_NETWORKS = 10_000


def ip_class_c_key(df: DataFrame, *, ip: str = IP, out: str = "class_c_octet") -> DataFrame:
    """Append the class C first octet (192..223) of a well-formed address, else NULL."""
    return df.withColumn(out, class_c_octet(ip))


def ip_prefix24_key(df: DataFrame, *, ip: str = IP, out: str = "prefix24") -> DataFrame:
    """Append the normalised ``a.b.c`` network of a well-formed address, else NULL."""
    return df.withColumn(out, prefix24(ip))


def ip_class_c_counts(df: DataFrame, *, ip: str = IP) -> DataFrame:
    """``(class_c_octet, freq)``: rows per class C first octet; keyless rows not counted."""
    return key_counts(df, class_c_octet(ip), "class_c_octet", "freq")


def ip_prefix24_counts(df: DataFrame, *, ip: str = IP) -> DataFrame:
    """``(prefix24, freq)``: rows per /24 network; keyless rows not counted.

    Grouping runs on the integer form of the network and renders text only
    for the (at most 2^24) result rows.
    """
    code = fresh_name(df, "code")
    counts = key_counts(df, prefix24_code(ip), code, "freq")
    return counts.select(prefix24_from_code(code).alias("prefix24"), "freq")


def ip_class_c_frequency(df: DataFrame, *, ip: str = IP, out: str = "freqIPv4CFirst",
                         counts_from: DataFrame | None = None) -> DataFrame:
    """Append the number of rows whose class C first octet equals this row's; 0 without one.

    Rows group by first octet only, so ``192.0.2.1`` and ``192.168.9.9`` count
    together. The count table has at most 32 rows and is broadcast.
    """
    return attach_frequency(df, class_c_octet(ip), out, broadcast_counts=True, counts_from=counts_from)


def ip_prefix24_frequency(df: DataFrame, *, ip: str = IP, out: str = "freqIPv4First3Octets",
                          counts_from: DataFrame | None = None) -> DataFrame:
    """Append the number of rows in this row's /24 network, any class; 0 without one.

    The count table is keyed by the integer network code, so it holds at most
    2^24 rows of 12 bytes each whatever the input size, and is broadcast.
    """
    return attach_frequency(df, prefix24_code(ip), out, broadcast_counts=True, counts_from=counts_from)


def heavy_networks(df: DataFrame, share: float = 0.01, *, ip: str = IP) -> DataFrame:
    """Address ranges that hold more than ``share`` of all rows beyond what their heavy sub-ranges explain.

    ``(network, own_members, all_members)`` for /24, /16 and /8 networks:
    ``own_members`` counts a range's rows outside its heavy sub-ranges,
    ``all_members`` all of its rows. Rows without a well-formed address belong
    to no range but count towards the total. The levels build on one count per
    /24 network, at most 2^24 rows whatever the input size.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    heavy = F.col("own") > total * F.lit(Decimal(str(share)))
    level = key_counts(df, prefix24_code(ip), "code", "own").withColumn("all", F.col("own"))
    found = []
    for length, written in ((24, ("65536", "256", "1")), (16, ("256", "1")), (8, ("1",))):
        level = level.withColumn("heavy", heavy)
        parts = [F.expr(f"code div {unit} % 256").cast("string") for unit in written]
        name = F.concat(F.concat_ws(".", *parts, *[F.lit("0")] * (4 - len(parts))), F.lit(f"/{length}"))
        found.append(level.where("heavy").select(name.alias("network"), F.col("own").alias("own_members"), F.col("all").alias("all_members")))
        rest = F.sum(F.when(F.col("heavy"), 0).otherwise(F.col("own")))
        level = level.groupBy(F.shiftright("code", 8).alias("code")).agg(rest.alias("own"), F.sum("all").alias("all"))
    return found[0].union(found[1]).union(found[2])


# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_prefix24(df: DataFrame, *, ip: str = IP, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row ``n_networks``: a HyperLogLog estimate of the distinct /24 networks.

    Each task keeps a sketch of ``2^lg_k`` buckets (16 KB at the default) and
    the sketches merge, so memory is fixed whatever the data. NULL keys are
    not counted.
    """
    sketch = F.hll_sketch_agg(prefix24_code(ip), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_networks"))


def approx_ip_prefix24_frequency(df: DataFrame, *, ip: str = IP, out: str = "freq_est",
                                 tracked: int = TRACKED_NETWORKS) -> DataFrame:
    """Append an estimate of the rows in this row's /24 network; 0 without one.

    One aggregation keeps a frequent-items sketch of ``tracked`` networks,
    whose list is broadcast and joined once. A network in it gets the sketch's
    upper bound. Any other is rarer than the sketch's error and gets 0.001 of
    all rows, which is the most by which an estimate exceeds the exact count;
    none falls below it.
    """
    code, item, est = fresh_name(df, "code"), fresh_name(df, "item"), fresh_name(df, "est")
    keyed = df.withColumn(code, prefix24_code(ip))
    sketch = keyed.agg(F.expr(f"approx_top_k({code}, {int(tracked)}, {int(tracked)})").alias("top"))
    frequent = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias(item), F.col("t.count").alias(est))
    joined = keyed.join(F.broadcast(frequent), F.col(code) == F.col(item), "left")
    rest = F.floor(df.agg(F.count(F.lit(1))).scalar() * 0.001)
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(F.col(code).isNull(), F.lit(0.0)).otherwise(F.coalesce(est, rest).cast("double")).alias(out),
    )


def class_c_address_key(ip: str = IP):
    """The class C first octet as a negative key (``-octet``), disjoint from every /24 code."""
    return -class_c_octet(ip)


def address_counts(df: DataFrame, *, ip: str = IP, key: str = "address_key", out: str = "n") -> DataFrame:
    """``(address_key, n)``: rows per class C first octet and per /24 network, in one table.

    /24 networks appear under their code (0 to 2^24 - 1), class C first octets
    under ``-octet`` (-223 to -192), so the table has at most 2^24 + 32 rows.
    Each member row contributes to both of its keys; one scan of the address
    column and one partially aggregated shuffle build the whole table.
    """
    keys = F.array(class_c_address_key(ip), prefix24_code(ip))
    return (
        df.select(F.explode(keys).alias(key))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
    )


def ip_address_frequencies(df: DataFrame, *, ip: str = IP, class_c_out: str = "freqIPv4CFirst",
                           prefix24_out: str = "freqIPv4First3Octets",
                           counts_from: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Append both address frequencies (class C first octet and /24 network) in one pass.

    Equivalent to :func:`ip_class_c_frequency` followed by
    :func:`ip_prefix24_frequency`, but both counts come from one table
    (:func:`address_counts`, at most 2^24 + 32 rows), broadcast once and probed
    twice; the member rows stream through two hash joins without a shuffle.
    ``counts`` gives that table (``address_key``, ``n``) where it is known already.
    """
    base = df if counts_from is None else counts_from
    key, n = fresh_name(df, "key"), fresh_name(df, "n")
    counts = address_counts(base, ip=ip, key=key, out=n) if counts is None else counts.select(
        F.col("address_key").alias(key), F.col("n").alias(n))
    cc, code, cc_key, code_key, cc_n, code_n = (fresh_name(df, s) for s in ("cc", "code", "ck", "pk", "cn", "pn"))
    keyed = df.withColumn(cc, class_c_address_key(ip)).withColumn(code, prefix24_code(ip))
    by_class = F.broadcast(counts.select(F.col(key).alias(cc_key), F.col(n).alias(cc_n)))
    by_network = F.broadcast(counts.select(F.col(key).alias(code_key), F.col(n).alias(code_n)))
    joined = (
        keyed.join(by_class, F.col(cc) == F.col(cc_key), "left")
        .join(by_network, F.col(code) == F.col(code_key), "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.coalesce(F.col(cc_n), zero).alias(class_c_out),
        F.coalesce(F.col(code_n), zero).alias(prefix24_out),
    )
