"""Member flags, referral counts, peak years, provider totals and address frequencies on small frames."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from memberlens.operators import members as mops
from memberlens.operators import network as nops

MEMBER_DDL = "email STRING, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING"

# Made-up member rows with edge values: the five member columns, then the
# expected enrichment at threshold 10000.
USERS_EDGE = [
    ("a@p1.example", 10000, 2015, "r1|r2", "192.0.2.1", True, True, 2, 4, 3),
    ("b@p1.example", 9999, 2015, "", "192.000.002.9", False, True, 0, 4, 3),
    ("c@p1.example", None, 2018, None, "192.0.2.999", False, True, 0, 4, 3),
    ("d@p2.example", 25000, 2018, "  ", "192.300.1.1", True, True, 0, 4, 0),
    ("e@p2.example", 0, 2011, "r1||r2|", "223.1.1.1", False, False, 4, 1, 1),
    ("f@p2.example", 20, 2012, "|", "224.1.1.1", False, False, 2, 0, 1),
    ("g@p3.example", 19, 2013, "r1|r1", "191.1.1.1", False, False, 2, 0, 1),
    ("h@p3.example", 1, None, "\t", " 192.0.2.1", False, False, 1, 0, 0),
    ("i@p3.example", 2, 2014, " r9 ", "192.0.2.1\n", False, False, 1, 0, 0),
    ("j@p4.example", None, 2016, "r3", None, False, False, 1, 0, 0),
]


@pytest.fixture(scope="module")
def users_edge(spark):
    return spark.createDataFrame([r[:5] for r in USERS_EDGE], MEMBER_DDL)


def _members(spark, rows):
    return spark.createDataFrame(rows, MEMBER_DDL)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_high_poster_default_threshold(users_edge):
    flags = {r.email: r.high_posts for r in mops.high_poster_flag(users_edge).collect()}
    assert flags["f@p2.example"] is True and flags["g@p3.example"] is False
    assert flags["c@p1.example"] is False


@pytest.mark.parametrize("threshold", [-3, 0, 1, 2**31 - 1])
def test_high_poster_compares_with_any_threshold(spark, threshold):
    posts = [None, -(2**31), -4, -3, 0, 1, 2**31 - 1]
    df = spark.createDataFrame([(p,) for p in posts], "numPosts INT")
    got = {r.numPosts: r.high_posts for r in mops.high_poster_flag(df, threshold).collect()}
    assert got == {p: p is not None and p >= threshold for p in posts}


def test_referral_count_follows_the_separators(spark):
    long_list = "|".join(f"m{i}" for i in range(4000))
    expected = {None: 0, "": 0, "     ": 0, " \t": 1, "\u00a0": 1, "|||": 4, "  | ": 2, "é|ß": 2, long_list: 4000}
    df = spark.createDataFrame([(text,) for text in expected], "referred STRING")
    assert {r.referred: r.n_referred for r in mops.referral_count(df).collect()} == expected


def test_every_year_wins_when_all_tie(spark):
    df = spark.createDataFrame([(y,) for y in (0, 1970, 2999, None)], "yearSignup INT")
    assert {r.yearSignup: r.maxYearSignup for r in mops.peak_signup_year_flag(df).collect()} == {
        0: True, 1970: True, 2999: True, None: False}
    assert sorted(r.yearSignup for r in mops.peak_signup_years(df).collect()) == [0, 1970, 2999]


def test_null_years_compete_but_never_win(spark):
    df = _members(spark, [("a", 1, None, None, None), ("b", 1, None, None, None), ("c", 1, 2020, None, None)])
    assert [r.maxYearSignup for r in mops.peak_signup_year_flag(df).collect()] == [False, False, False]
    assert mops.peak_signup_years(df).count() == 0
    counts = {r.yearSignup: r.signups for r in mops.signup_year_counts(df).collect()}
    assert counts == {None: 2, 2020: 1}


def test_frequencies_count_every_row_of_a_key(spark):
    # One hot network over many rows, its class C octet shared with a neighbour, and keys at the range's ends.
    ips = ["198.51.100.7"] * 40 + ["198.51.101.7", "191.255.255.1", "192.0.0.1", "223.255.255.1", "224.0.0.1", None]
    df = spark.createDataFrame([(ip,) for ip in ips], "ipAddress STRING").repartition(5)
    both = nops.ip_prefix24_frequency(nops.ip_class_c_frequency(df)).distinct().collect()
    assert {r.ipAddress: (r.freqIPv4CFirst, r.freqIPv4First3Octets) for r in both} == {
        "198.51.100.7": (41, 40), "198.51.101.7": (41, 1), "191.255.255.1": (0, 1), "192.0.0.1": (1, 1),
        "223.255.255.1": (1, 1), "224.0.0.1": (0, 1), None: (0, 0)}


def test_keys_on_malformed_addresses(spark):
    ips = ["192.300.1.1", "192.000.002.9", "192.0.2.999", "192.0.2.1:80", "::ffff:192.0.2.1", "192.0.2",
           "١٩٢.0.2.1", "256.1.1.1", "unknown", "", None, "192.0.2.1\n", " 192.0.2.1"]
    df = _members(spark, [(f"u{i:02d}", 1, 1, None, ip) for i, ip in enumerate(ips)])
    rows = nops.ip_prefix24_key(nops.ip_class_c_key(df)).orderBy("email").collect()
    assert [r.class_c_octet for r in rows] == [192, 192, 192] + [None] * 10
    assert [r.prefix24 for r in rows] == [None, "192.0.2", "192.0.2"] + [None] * 10


def test_helper_names_do_not_collide(spark):
    from memberlens.operators import frequency

    taken = [f"_{stem}_{n}" for stem in ("key", "n", "top", "code") for n in range(400)]
    df = spark.createDataFrame([("192.0.2.1", 2020)], "ipAddress STRING, yearSignup INT")
    df = df.select("*", *(F.lit(7).alias(name) for name in taken))
    assert frequency.fresh_name(df, "key") not in taken
    out = mops.peak_signup_year_flag(nops.ip_prefix24_frequency(nops.ip_class_c_frequency(df))).first()
    assert all(out[name] == 7 for name in taken)
    assert (out.freqIPv4CFirst, out.freqIPv4First3Octets, out.maxYearSignup) == (1, 1, True)


def test_posts_by_provider(users_edge, spark):
    got = {r.provider: r.totalPosts for r in mops.posts_by_provider(users_edge).collect()}
    assert got == {"p1.example": 19999, "p2.example": 25020, "p3.example": 22, "p4.example": None}
    hot = [Row(region="north", numPosts=2**31 - 1)] * 3 + [Row(region=None, numPosts=-5), Row(region="", numPosts=None)]
    got = {r.provider: r.totalPosts for r in mops.posts_by_provider(spark.createDataFrame(hot), provider="region").collect()}
    assert got == {"north": 3 * (2**31 - 1), None: -5, "": None}
    odd = _members(spark, [(None, 1, 1, None, None), ("nodomain", 2, 1, None, None), ("a@b@c", 3, 1, None, None)])
    got = {r.provider: r.totalPosts for r in mops.posts_by_provider(odd).collect()}
    assert got == {None: 1, "": 2, "b": 3}
