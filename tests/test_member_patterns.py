"""E-mail typos, percentiles, rings, greetings, ranges and bursts against brute force and made-up cases."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from compare import same_rows
from conftest import data_root
from memberlens.functions.network import prefix24
from memberlens.operators import components, referrals
from memberlens.operators.deliveries import delivery_gaps
from memberlens.operators.members import post_sketches, signup_year_post_percentiles
from memberlens.operators.network import heavy_networks
from memberlens.operators.referrals import referral_rings, referrer_activity, top_referrer_overlap
from memberlens.operators.release import members_release
from memberlens.plans import jobs
from test_deliveries import history, settled_dates

MEMBERS = "email STRING, numPosts INT, yearSignup INT, referred STRING, ipAddress STRING, id STRING, key STRING, pool STRING"
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _members(spark, rows):
    """Made-up members, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], MEMBERS)


def one_typo(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or (len(a) > 1 and a[:2] == b[1::-1] and a[2:] == b[2:])


def typo_pairs(members):
    """Pairs among (email, network) rows by comparing every two e-mails of like length."""
    rows, networks = Counter(), defaultdict(set)
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for email, network in members:
        email = (email or "").strip(" ").translate(small)
        if email:
            rows[email] += 1
            networks[email] |= {network} - {None}
    by_length = defaultdict(list)
    for email in sorted(rows):
        by_length[len(email)].append(email)
    met = ((a, b) for n, found in by_length.items() for a in found for b in (*found, *by_length.get(n + 1, ())) if len(b) > n or a < b)
    pairs = (sorted(pair) for pair in met if one_typo(*pair))
    return [(a, b, rows[a], rows[b], bool(networks[a] & networks[b])) for a, b in pairs]


@SCALES
def test_email_typos_match_all_pairs(spark, scale):
    folder = os.path.join(data_root(), scale)
    members = jobs.read_members(spark, folder)
    expected = typo_pairs(_rows(members.select("email", prefix24("ipAddress"))))
    assert expected
    ok, message = same_rows(_rows(jobs.find_email_typos(spark, folder)), expected)
    assert ok, message


def test_referrer_activity_copies_no_row_per_count(spark):
    members = _members(spark, [("a@x", 30, 2020, "m1|m2", "192.0.2.1"), ("a@x", 1, 2020, "m1", None), (None, 50, 2020, "m1", "192.0.2.9")])
    found = referrer_activity(members)
    assert sorted(map(tuple, found.collect())) == [("m1", 3, 1, 1, 1), ("m2", 1, 1, 1, 1)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_components_look_up_only_the_nodes_left_in_each_pass(spark, monkeypatch):
    stored, store = {}, components.store
    monkeypatch.setattr(components, "store", lambda frame, stem: stored.setdefault(stem, []).append(frame) or store(frame, stem))
    found = components.connected_components(spark.range(200).selectExpr("id as a", "id + 1 as b"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in range(201)}
    plan = stored["roots"][0]._jdf.queryExecution().optimizedPlan()
    joined = 0
    while plan.children().size():
        joined += plan.nodeName() == "Join"
        plan = plan.children().apply(0)
    assert len(stored["merged"]) > 2 and joined == 1  # the first pass's nodes are joined once, not once per pass


def _within(values, estimate, share, error=0.01):
    smaller, up_to = sum(v < estimate for v in values), sum(v <= estimate for v in values)
    return estimate in values and smaller <= (share + error) * len(values) and up_to >= (share - error) * len(values)


@SCALES
def test_percentiles_lie_within_a_hundredth(spark, scale):
    folder = os.path.join(data_root(), scale)
    years = defaultdict(list)
    for posts, year in _rows(jobs.read_members(spark, folder).select("numPosts", "yearSignup")):
        years[year] += [] if posts is None else [posts]
    found = {r[0]: r[1:] for r in _rows(jobs.estimate_post_percentiles(spark, folder))}
    assert found.keys() == years.keys()
    for year, posts in years.items():
        n, *estimates = found[year]
        assert n == len(posts)
        assert all(_within(posts, e, p) for e, p in zip(estimates, (0.5, 0.9, 0.99))) if n else estimates == [None] * 3


def test_percentiles_of_a_large_year_and_merged_sketches(spark):
    numbers = spark.range(300_000).selectExpr("CAST(id * 7919 % 300000 - 1000 AS INT) AS numPosts", "2020 AS yearSignup")
    found = signup_year_post_percentiles(numbers).first()
    values = range(-1000, 299_000)
    assert found.n_posts == 300_000 and all(_within(values, found[2 + at], p, 0.005) for at, p in enumerate((0.5, 0.9, 0.99)))
    halves = post_sketches(numbers.where("numPosts < 100000")).union(post_sketches(numbers.where("numPosts >= 100000")))
    merged = halves.selectExpr("kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch), 0.5D) AS p50").first()
    assert _within(values, merged.p50, 0.5, 0.005)


def rings(named, k):
    """Peel (referrer, email) pairs one at a time, then merge referrers who share a member."""
    named = set(named)
    while True:
        referrers, emails = Counter(r for r, _ in named), Counter(e for _, e in named)
        weak = {(r, e) for r, e in named if referrers[r] < k or emails[e] < k}
        if not weak:
            break
        named -= weak
    ring = {r: {r} for r, _ in named}
    shared = defaultdict(set)
    for r, e in named:
        shared[e].add(r)
    for together in shared.values():
        merged = set().union(*(ring[r] for r in together))
        ring.update(dict.fromkeys(merged, merged))
    return [(r, min(ring[r]), referrers[r], len(ring[r]), len({e for x, e in named if x in ring[r]})) for r in ring]


def _named(rows):
    from re import fullmatch

    return {(entry.strip(" "), email) for email, referred in rows if email for entry in (referred or "").split("|") if fullmatch("m[0-9]+", entry.strip(" "))}


@SCALES
def test_rings_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = _rows(jobs.read_members(spark, folder).select("email", "referred"))
    ok, message = same_rows(_rows(jobs.find_referral_rings(spark, folder)), rings(_named(rows), 2))
    assert ok, message


def test_rings_need_repeated_shared_members(spark):
    # Made-up circles: m1, m2 share two members; m3 hangs on by one; m10 to m12 form a cycle; m20 refers alone.
    lists = {"a": "m1|m2|m3", "b": "m1|m2", "c": "m10|m11", "d": "m11|m12", "e": "m12|m10", "f": "m20", "g": "m20", "": "m1|m3", None: "m1|m3"}
    members = _members(spark, [(email, None, None, referred, None) for email, referred in lists.items()] * 2)
    found = sorted(_rows(referral_rings(members)))
    assert found == sorted(rings(_named(lists.items()), 2)) and ("m1", "m1", 2, 2, 2) in found and ("m12", "m10", 2, 3, 3) in found
    assert {r[0] for r in found} == {"m1", "m2", "m10", "m11", "m12"}
    assert _rows(referral_rings(members.limit(0))) == [] == _rows(top_referrer_overlap(members.limit(0)))
    assert ("m1", "m2", 2, 2, 2) in _rows(top_referrer_overlap(members))
    assert _rows(top_referrer_overlap(members, 2)) == []  # of equal referrers, m1 and m10 come first


def test_passes_to_the_core_join_once(spark, monkeypatch):
    stored, store = [], referrals.store
    monkeypatch.setattr(referrals, "store", lambda frame, stem: stored.append(frame) or store(frame, stem))
    named = spark.createDataFrame([("m1", "a"), ("m1", "b"), ("m2", "a"), ("m2", "b"), ("m3", "c")], "referrer string, email string")
    assert sorted(_rows(referrals.referral_core(named, 2))) == [("m1", "a"), ("m1", "b"), ("m2", "a"), ("m2", "b")]
    joins = [frame._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") for frame in stored]
    assert joins[0] == 0 and set(joins[1:]) == {1}


@SCALES
def test_greetings_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    read = lambda table: pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    lines = pd.concat([read("member_lines"), read("member_update_lines")], ignore_index=True)
    current = {r[0]: r[3:5] for r in history(lines) if r[2] is None}
    born = {person: date for person, date, _ in settled_dates(read("birthday_lines")) if date}
    years = lambda date, day: int((day - date).days * 4 / 1461)
    expected = []
    links = {(int(p), e) for p, e in read("member_persons").itertuples(index=False) if not pd.isna(p) and e is not None}
    for person, email in links:
        date = born.get(person)
        if date and email in current and years(date, dt.date(2024, 6, 15)) != years(date, dt.date(2025, 5, 15)):
            posts, year = current[email]
            expected.append((person, email, date, f"{date:%m-%d}", posts, year, posts is not None and posts >= 20))
    ok, message = same_rows(_rows(jobs.list_birthday_greetings(spark, folder)), expected)
    assert ok, message


def test_heavy_ranges_leave_out_heavy_parts(spark):
    # 200 made-up rows: more than 2 are heavy. Exactly 1% is not, and differently written addresses count together.
    addresses = ["10.0.0.1"] * 2 + ["10.0.1.1"] * 3 + ["10.0.2.1", "010.000.003.9"] + ["10.9.0.1", "10.8.0.1", "10.7.1.1"] + [None] * 190
    found = sorted(_rows(heavy_networks(_members(spark, [(None, None, None, None, a) for a in addresses]))))
    assert found == [("10.0.0.0/16", 4, 7), ("10.0.0.0/8", 3, 10), ("10.0.1.0/24", 3, 3)]
    assert _rows(heavy_networks(_members(spark, []))) == []


def test_release_widens_small_groups(spark):
    # Made-up members of one year: three in one /24, two in neighbours of one /16, two elsewhere, one of them without an address.
    rows = [("a", 20), ("b", 1), ("c", None), ("a", 1)], [("d", 99), ("d", 1)], [("e", 20)], [("f", 1)], [("g", 20), (None, 1)]
    networks = "10.0.0.1", "10.1.0.1", "10.1.1.1", "99.0.0.1", None
    members = _members(spark, [(e, n, None, None, ip) for part, ip in zip(rows, networks) for e, n in part])
    assert sorted(_rows(members_release(members, k=2)), key=str) == sorted(
        [(None, "10.0.0.0/24", 3, 1), (None, "10.1.0.0/16", 2, 2), (None, "*", 2, 1)], key=str)
    assert [r[1] for r in _rows(members_release(members, k=3))] == ["10.0.0.0/24", "*"]
    assert _rows(members_release(members.limit(0))) == []


def test_bursts_end_after_more_than_the_gap(spark):
    at = [dt.datetime(2025, 1, 1, 11, 59), dt.datetime(2025, 1, 1, 23, 59), dt.datetime(2025, 1, 2, 11, 59, 0, 1)]
    lines = [("a", 2, "", at[0]), ("a", 1, "", at[1]), ("b", 1, "", at[1]), ("c", 1, "", at[2]), ("d", 1, "", at[2])]
    feed = spark.createDataFrame(lines, "file STRING, line_no INT, line STRING, arrived_at TIMESTAMP_NTZ")
    found = sorted(_rows(delivery_gaps({"x": feed, "y": feed.where("file = 'b'"), "z": feed.limit(0)})))
    assert found == [("x", at[0], at[1], 2, 3, None), ("x", at[2], at[2], 2, 2, at[1]), ("y", at[1], at[1], 1, 1, None)]
