"""Who refers whom: activity per referrer and groups of referrers who share members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.network import prefix24_code
from memberlens.operators.components import connected_components
from memberlens.operators.members import DEFAULT_MIN_POSTS
from memberlens.sources.workspace import store

# An entry between separators that is an id: 'm' and ASCII digits, spaces around it ignored.
REFERRER_ID = r"(?:\A|\|) *(m[0-9]+) *(?=\||\z)"


def referrer_ids(referred: str = "referred") -> Column:
    """The distinct referrer ids that a pipe-separated list names; other entries are ignored."""
    return F.array_distinct(F.regexp_extract_all(F.col(referred), F.lit(REFERRER_ID), F.lit(1)))


def referrer_activity(df: DataFrame, threshold: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """``(referrer, referrals, members, high_posters, networks)`` per distinct referrer id.

    ``referrals`` counts the rows that name the id. The others count distinct
    values on those rows: e-mails, e-mails with at least ``threshold`` posts,
    and /24 networks. Rows are first reduced to one per id and e-mail and one
    per id and network, so an id named by many members is spread over tasks.
    """
    named = df.select(F.explode(referrer_ids()).alias("referrer"), "email", (F.col("numPosts") >= threshold).alias("high"))
    by_email = named.groupBy("referrer", "email").agg(F.count(F.lit(1)).alias("n"), F.max("high").alias("high"))
    members = by_email.select("referrer", "n", F.col("email").alias("member"), F.when(F.col("high"), F.col("email")).alias("poster"), F.lit(None).alias("network"))
    placed = df.select(F.explode(referrer_ids()).alias("referrer"), prefix24_code("ipAddress").alias("network")).distinct()
    return members.unionByName(placed, allowMissingColumns=True).groupBy("referrer").agg(
        F.sum("n").alias("referrals"),
        F.count("member").alias("members"),
        F.count("poster").alias("high_posters"),
        F.count("network").alias("networks"),
    )


def referrals_of_members(df: DataFrame) -> DataFrame:
    """``(referrer, email)``: who refers which member, repeated as in ``df``. NULL and empty e-mails are no members."""
    return df.where("email <> ''").select(F.explode(referrer_ids()).alias("referrer"), "email")


def top_referrer_overlap(df: DataFrame, k: int = 100) -> DataFrame:
    """``(referrer_a, referrer_b, members_a, members_b, shared)`` for the ``k`` referrers with the most members.

    One row per pair of them that refers a member in common; ties at the cut go
    to the smaller id. Members are first counted per combination of top
    referrers, so pairs are formed for combinations, of at most ``k`` ids each,
    and not for members. Runs a job when called.
    """
    named = store(referrals_of_members(df).distinct(), "referrals")
    top = named.groupBy("referrer").agg(F.count(F.lit(1)).alias("members")).orderBy(F.desc("members"), "referrer").limit(k)
    top = store(top, "top-referrers")
    by_member = named.join(F.broadcast(top.select("referrer")), "referrer").groupBy("email").agg(F.sort_array(F.collect_list("referrer")).alias("ids"))
    combined = by_member.where(F.size("ids") > 1).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    first = combined.select("n", "ids", F.posexplode("ids").alias("at", "referrer_a"))
    pairs = first.select("referrer_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("referrer_b"), "n")
    shared = pairs.groupBy("referrer_a", "referrer_b").agg(F.sum("n").alias("shared"))
    size = lambda x: F.broadcast(top.select(F.col("referrer").alias(f"referrer_{x}"), F.col("members").alias(f"members_{x}")))
    joined = shared.join(size("a"), "referrer_a").join(size("b"), "referrer_b")
    return joined.select("referrer_a", "referrer_b", "members_a", "members_b", "shared")


def referral_core(named: DataFrame, k: int) -> DataFrame:
    """The largest part of ``(referrer, email)`` in which every referrer has ``k`` members and every member ``k`` referrers.

    Each pass drops the referrers and members with fewer, until none is left to drop.
    Most members have one referrer, so they go first: a member's rows are brought
    together once, to drop repeated ones and to count its referrers.
    """
    referrers = F.count(F.lit(1)).over(Window.partitionBy("email"))
    several = named.repartition("email").distinct().withColumn("_n", referrers).where(F.col("_n") >= k)
    left, before = store(several.select("referrer", "email"), "core"), None
    while (count := left.count()) != before and count:
        before = count
        enough = left.groupBy("referrer").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select("referrer")
        several = left.join(enough, "referrer", "left_semi").withColumn("_n", referrers).where(F.col("_n") >= k)
        left = store(several.select("referrer", "email"), "core")
    return left


def referral_rings(df: DataFrame, k: int = 2) -> DataFrame:
    """``(referrer, ring_id, members, ring_referrers, ring_members)`` for referrers who share members time and again.

    Only the core counts: referrers with at least ``k`` members that at least
    ``k`` of these referrers share. Core referrers who reach one another over
    shared core members form a ring, named by its smallest id. ``members`` are
    the core members of a referrer. Runs jobs when called.
    """
    core = referral_core(referrals_of_members(df), k)
    links = core.join(core.groupBy("email").agg(F.min("referrer").alias("first")), "email")
    rings = connected_components(links.select(F.col("first").alias("a"), F.col("referrer").alias("b")))
    placed = core.join(rings.select(F.col("node").alias("referrer"), F.col("component").alias("ring")), "referrer", "left")
    placed = store(placed.select("referrer", "email", F.coalesce("ring", "referrer").alias("ring_id")), "rings")
    referrers = placed.groupBy("ring_id", "referrer").agg(F.count(F.lit(1)).alias("members"))
    # All referrers of a member are in one ring, so a ring's distinct members are its distinct e-mails.
    members = placed.select("ring_id", "email").distinct().groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_members"))
    sizes = referrers.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_referrers")).join(members, "ring_id")
    return referrers.join(sizes, "ring_id").select("referrer", "ring_id", "members", "ring_referrers", "ring_members")


def referral_groups(df: DataFrame) -> DataFrame:
    """``(referrer, group_id, group_referrers, group_referrals)`` per distinct referrer id.

    Ids named by one row belong together, and so do groups that share an id,
    however long the chain. ``group_id`` is the group's smallest id,
    ``group_referrers`` its number of ids and ``group_referrals`` the number of
    rows naming any of them. A row links its smallest id to each of its others,
    so a list of n ids gives n links, not n squared. Runs jobs when called.
    """
    named = df.select(referrer_ids().alias("ids")).where(F.size("ids") > 0)
    links = named.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
    # A row names its smallest id once, so the links of an id to itself count the rows it stands for.
    counted = store(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "referrals")
    rows = F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0))
    ids = counted.groupBy(F.col("b").alias("referrer")).agg(rows.alias("n"))
    groups = connected_components(counted.select("a", "b")).withColumnRenamed("node", "referrer")
    grouped = ids.join(groups, "referrer", "left").select("referrer", F.coalesce("component", "referrer").alias("group_id"), "n")
    grouped = store(grouped, "referral-groups")
    totals = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_referrers"), F.sum("n").alias("group_referrals"))
    return grouped.join(totals, "group_id").select("referrer", "group_id", "group_referrers", "group_referrals")
