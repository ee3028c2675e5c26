"""Column functions against plain-Python statements of their rules, on seeded random text.

Each test builds one frame of generated strings (made up for the test, with
odd characters mixed in) and compares every row with the Python rule.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from memberlens.functions import birthdays as bf
from memberlens.functions import network as nf
from memberlens.functions import text as tf

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
AS_OF = dt.date(2024, 6, 15)


def _strings(seed: int, alphabet: list[str], count: int = 3000, max_len: int = 18) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, ""]
    for _ in range(count):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))))
    return out


def _addresses(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    junk = [" ", "\n", ":80", "٣", "x", ".", ""]
    out = _strings(seed, list("0123456789.") + junk, 800)
    for _ in range(3000):
        groups = [str(rng.choice([rng.randint(0, 999), rng.randint(0, 255), rng.randint(190, 225)]))
                  for _ in range(rng.choice([3, 4, 4, 4, 5]))]
        groups = [g.zfill(rng.randint(1, 3)) if rng.random() < 0.2 else g for g in groups]
        text = ".".join(groups)
        if rng.random() < 0.1:
            text = rng.choice(junk) + text if rng.random() < 0.5 else text + rng.choice(junk)
        out.append(text)
    return out


def _dates(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    out = _strings(seed, list("0123456789-/ T:"), 800)
    for _ in range(3000):
        y, m, d = rng.randint(1000, 2039), rng.randint(0, 13), rng.randint(0, 32)
        ms = str(m).zfill(rng.choice([1, 2])) if m < 10 else str(m)
        ds = str(d).zfill(rng.choice([1, 2])) if d < 10 else str(d)
        text = f"{y}-{ms}-{ds}"
        text += rng.choice(["", "", "", " 10:00", "T00:00:00", "x", "\n", "-"])
        if rng.random() < 0.05:
            text = " " + text
        out.append(text)
    return out


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")


WELL_FORMED = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")


def _class_c(s):
    if s is None or not WELL_FORMED.fullmatch(s):
        return None
    first = int(s.split(".")[0])
    return first if 192 <= first <= 223 else None


def _prefix24(s):
    if s is None or not WELL_FORMED.fullmatch(s):
        return None
    a, b, c = (int(x) for x in s.split(".")[:3])
    return f"{a}.{b}.{c}" if max(a, b, c) <= 255 else None


def _strict_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if INT_MIN <= v <= INT_MAX else None


def _month_day(s):
    if s is None:
        return None
    parts = s.split("-")
    return f"{parts[1]}-{parts[2]}" if len(parts) >= 3 else None


def _age(s):
    if s is None:
        return None
    m = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]|\Z)", s)
    if not m:
        return None
    try:
        born = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    days4 = (AS_OF - born).days * 4
    return abs(days4) // 1461 * (1 if days4 >= 0 else -1)


def _referrals(s):
    if s is None or s.strip(" ") == "":
        return 0
    return s.count("|") + 1


def test_address_keys(spark):
    values = _addresses(1)
    rows = _frame(spark, values).select(
        "i", nf.class_c_octet("s").alias("c"), nf.prefix24("s").alias("p")).orderBy("i").collect()
    assert [(r.c, r.p) for r in rows] == [(_class_c(v), _prefix24(v)) for v in values]


def test_strict_int(spark):
    values = _strings(2, list("0123456789+- .e") + ["٤", "99999999999"], 3000, 12)
    rows = _frame(spark, values).select("i", tf.strict_int("s").alias("v")).orderBy("i").collect()
    assert [r.v for r in rows] == [_strict_int(v) for v in values]


def test_month_day_and_age(spark):
    values = _dates(3)
    rows = _frame(spark, values).select(
        "i", bf.month_day("s").alias("md"), bf.age_on(bf.parse_birth_date("s"), F.lit(AS_OF)).alias("age")
    ).orderBy("i").collect()
    assert [r.md for r in rows] == [_month_day(v) for v in values]
    assert [r.age for r in rows] == [_age(v) for v in values]


def test_referral_count(spark):
    from memberlens.operators.members import referral_count

    values = _strings(4, list("m1|  \t") + ["||", "m42"], 3000, 20)
    df = _frame(spark, values).withColumnRenamed("s", "referred")
    rows = referral_count(df).orderBy("i").collect()
    assert [r.n_referred for r in rows] == [_referrals(v) for v in values]
