"""The manifest's trees, proofs and log places against a plain recursive tree, on made-up records."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from memberlens.llm import merkle_log

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, at string, node string, received string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def fold(nodes, proofs):
    """The root over ``nodes``; ``proofs`` gets (before, after) per level for each first node's index."""
    owners = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(at, min(at + 3, len(nodes)))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for owner in owners[at]:
                    proofs[owner].append(("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)))
        nodes, owners = [h(*(nodes[i] for i in run)) for run in runs], [[o for i in run for o in owners[i]] for run in runs]
    return nodes[0]


def expected(records, received):
    groups = {}
    for record in records:
        groups.setdefault(record[1], []).append(record)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own, subroots = {}, []
    for name in names:
        rows = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0))
        proofs = [[] for _ in rows]
        subroots.append(fold([leaf(*r) for r in rows], proofs))
        own |= {r[0]: (name, proof) for r, proof in zip(rows, proofs, strict=True)}
    above = [[] for _ in names]
    root = fold(subroots, above)
    out = {}
    for record in records:
        name, proof = own[record[0]]
        steps = [*proof, *above[names.index(name)]]
        node = leaf(*received(record))
        for before, after in steps:
            node = h(before, node, after)
        proof = h("".join(before + after for before, after in steps))
        out[record[0]] = (leaf(*record), subroots[names.index(name)], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_audit_matches_a_recursive_tree(spark, levels):
    sizes = {None: 2, "": 1, "a": 28, "b": 9, "é": 4, "Z": 10}
    records, n = [(None, "a", None, None, None)], 0
    for source, size in sizes.items():
        for at in range(size):
            n += 7
            text = [None, "", "one\ntwo\n", "x" * 300_000, "漢字 ß"][at % 5]
            records.append((n, source, "de" if at % 3 else None, at if at % 4 else None, text))
    frame = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in records], SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    frame = frame.withColumn("received", F.struct("doc_id", "source", "lang", "n_chars", text.alias("text")))
    changed = lambda r: (*r[:4], r[4].replace("\n", "") if r[4] and r[0] is not None and r[0] % 2 == 0 else r[4])
    found = {r[0]: tuple(r[1:]) for r in merkle_log.audit(frame, levels=levels).collect()}
    want = expected(records, changed)
    assert found == want
    assert {r[-1] for r in want.values()} == {True, False}


def test_an_empty_dataset_has_no_rows(spark):
    frame = spark.createDataFrame([], SCHEMA)
    frame = frame.withColumn("received", F.struct(*merkle_log.FIELDS))
    assert merkle_log.audit(frame).collect() == []


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 27, 28, 80])
def test_places_follow_from_subtree_sizes(count):
    height = merkle_log.levels_above(count)
    leaves = [h(str(at)) for at in range(count)]
    log = list(merkle_log.postorder(leaves, height))
    level, nodes = 0, leaves
    while True:
        assert [log[merkle_log.place(count, height, level, at)] for at in range(len(nodes))] == nodes
        if level == height:
            break
        level, nodes = level + 1, [h(*nodes[at : at + 3]) for at in range(0, len(nodes), 3)]
    assert log[-1] == nodes[0]
