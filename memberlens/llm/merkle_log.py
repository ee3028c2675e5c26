"""Merkle manifest of a dataset, kept as logs of tree nodes in postorder.

Every record is a leaf. The leaves of a group form a tree in which every run of
three neighbours becomes one node, and the groups' roots form a tree of their
own in the same way. Builders work on aligned parts of a tree, ``3 ** levels``
neighbouring nodes at a time, and append each node as soon as it is complete. A
node's place in such a log follows from the sizes of the subtrees before it, so
a proof reads a leaf's siblings from the log without an index or a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.sources.workspace import store

ARITY = 3
#: Levels of a tree that one builder completes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Hexadecimal digits of a digest.
DIGEST = 64


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its UTF-8 length, a colon and its text, or as ``-`` where NULL."""
    text = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*written), 256)


def levels_above(leaves: int) -> int:
    """Levels between ``leaves`` nodes and their root."""
    height = 0
    while ARITY**height < leaves:
        height += 1
    return height


def postorder(leaves: list[str], height: int) -> Iterator[str]:
    """The nodes of a tree over ``leaves`` in the order of their completion, the root last."""
    waiting: list[list[str]] = [[] for _ in range(height + 1)]
    for at, node in enumerate(leaves, 1):
        for level in range(height + 1):
            yield node
            waiting[level].append(node)
            if level == height or (len(waiting[level]) < ARITY and at < len(leaves)):
                break
            node = digest("".join(waiting[level]))
            waiting[level] = []


def place(leaves: int, height: int, level: int, at: int) -> int:
    """Where node ``at`` of a level stands in the postorder of a tree over ``leaves``."""
    first = at * ARITY**level
    own = min(ARITY**level, leaves - first)
    before = sum(first // ARITY**k for k in range(height + 1))
    return before + sum(-(-own // ARITY**k) for k in range(level + 1)) - 1


def siblings(log: str, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf, level by level, the digests before and after its ancestor in that node's run."""
    around = []
    for level in range(height):
        count = -(-leaves // ARITY**level)
        starts = [DIGEST * place(leaves, height, level, at) for at in range(count)]
        nodes = [log[at : at + DIGEST] for at in starts]
        runs = [nodes[at : at + ARITY] for at in range(0, count, ARITY)]
        around.append([("".join(run[:at]), "".join(run[at + 1 :])) for run in runs for at in range(len(run))])
    return [[around[level][at // ARITY**level] for level in range(height)] for at in range(leaves)]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Append ``at``, each row's place from 0 within its ``tree`` by ``order``, and the tree's size ``leaves``.

    Rows are dealt to tasks by range, so that a tree with a large part of all
    rows is spread over many; only counts per tree and task are then combined.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = store(ranged.withColumn("_place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_place", 33).alias("_part")
    parts = ranged.groupBy("tree", part).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("leaves"))
    found = ranged.withColumn("_part", part).join(parts, ["tree", "_part"])
    return found.select(*rows.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias("at"), "leaves")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"at div {ARITY**levels}"))


def append_level(nodes: DataFrame, levels: int) -> DataFrame:
    """Complete the next ``levels`` levels over ``nodes`` (``tree``, ``at``, ``node``, ``leaves``).

    One row per builder: ``tree``, ``block``, the ``height`` and number of
    leaves (``own``) of its part, its ``log`` and how many nodes remain above
    (``leaves``). A tree of one node is complete: its log is that node.
    """

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        first = part.iloc[0]
        height = min(levels, levels_above(int(first["leaves"])))
        log = "".join(postorder(part["node"].tolist(), height))
        row = (first["tree"], first["block"], height, len(part), log, -(-int(first["leaves"]) // ARITY**height))
        return pd.DataFrame([row], columns=["tree", "block", "height", "own", "log", "leaves"])

    schema = "tree string, block long, height int, own int, log string, leaves long"
    return _blocks(nodes.select("tree", "at", "node", "leaves"), levels).groupBy("tree", "block").applyInPandas(build, schema)


def append_tree(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Logs from the leaves up, until every tree has one root. Each is stored; none when there are no nodes."""
    logs = []
    left = nodes.agg(F.max("leaves")).first()[0]
    while left and (left > 1 or not logs):
        logs.append(store(append_level(nodes, levels), "merkle-log"))
        nodes = logs[-1].select("tree", F.col("block").alias("at"), F.right("log", F.lit(DIGEST)).alias("node"), "leaves")
        left = -(-left // ARITY ** min(levels, levels_above(left)))
    return logs


def _root(log: DataFrame) -> DataFrame:
    return log.select("tree", F.right("log", F.lit(DIGEST)).alias("node"))


PATH = "array<struct<before: string, after: string>>"


def _paths(logs: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Siblings up to the top (``path``) of the leaves of the last log, given those of each tree's root (``above``)."""
    paths = above
    for log in reversed(logs):

        def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    upper = [(step["before"], step["after"]) for step in row.path]
                    own = siblings(row.log, row.own, row.height)
                    first = row.block * ARITY**levels
                    yield pd.DataFrame({"tree": row.tree, "at": range(first, first + row.own), "path": [[*steps, *upper] for steps in own]})

        reached = paths.select("tree", F.col("at").alias("block"), "path")
        paths = log.join(reached, ["tree", "block"]).mapInPandas(extend, f"tree string, at long, path {PATH}")
    return paths


def _prove(leaves: DataFrame, log: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Proof of each leaf, and the root that follows from the record received and the siblings."""

    def prove(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        leaves, log = leaves.sort_values("at"), logs.iloc[0]
        upper = [(step["before"], step["after"]) for step in log["path"]]
        beyond = "".join(before + after for before, after in upper)
        proofs, folded = [], []
        for node, steps in zip(leaves["received"], siblings(log["log"], int(log["own"]), int(log["height"])), strict=True):
            proofs.append(digest("".join(before + after for before, after in steps) + beyond))
            for before, after in (*steps, *upper):
                node = digest(before + node + after)
            folded.append(node)
        return leaves[["doc_id", "tree", "node"]].assign(proof_sha256=proofs, folded_root=folded)

    keys = ["tree", "block"]
    logs = log.join(above.select("tree", F.col("at").alias("block"), "path"), keys)
    schema = "doc_id long, tree string, node string, proof_sha256 string, folded_root string"
    return _blocks(leaves, levels).groupBy(*keys).cogroup(logs.groupBy(*keys)).applyInPandas(prove, schema)


def audit(documents: DataFrame, received: str = "received", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents`` and check a copy of each record against it.

    ``documents`` holds the columns ``FIELDS``, and in ``received`` a struct of
    the same fields as a reader got them. One row per document: ``doc_id``, its
    ``leaf``, the root of its source (``subroot``) and of all (``root``),
    ``proof_sha256`` (digest of the leaf's siblings up to the root), the
    ``folded_root`` that follows from the received record and those siblings,
    and ``verified``, whether that is the root.

    Leaves are ordered by ``doc_id``, NULL first; rows that repeat it by their
    digest. Documents without a source form a source of their own, before the
    others. Any field may be NULL or empty. No documents give no rows.
    """
    # The first character keeps documents without a source apart from those whose source is empty.
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    copy = leaf_digest(*(F.col(received)[f] for f in FIELDS))
    leaves = documents.select("doc_id", tree.alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("node"), copy.alias("received"))
    leaves = store(numbered(store(leaves, "digests"), ["doc_id", "node", "received"]), "leaves")
    logs = append_tree(leaves, levels)
    if not logs:
        return leaves.selectExpr("doc_id", "node leaf", "node subroot", "node root", "node proof_sha256", "node folded_root", "true verified")

    # A log's part above a tree's leaves is complete once its tree has one node left.
    roots = _root(logs[-1]).withColumnRenamed("node", "subroot")
    tops = store(numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("subroot").alias("node")), ["source"]), "subroots")
    top_logs = append_tree(tops, levels)
    root = F.lit(_root(top_logs[-1]).first()["node"])
    start = _root(top_logs[-1]).select("tree", F.lit(0).cast("long").alias("at"), F.array().cast(PATH).alias("path"))
    of_source = tops.select("tree", "at", "source", F.col("node").alias("subroot")).join(_paths(top_logs, start, levels), ["tree", "at"])
    of_source = store(of_source.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "subroot"), "source-paths")

    proofs = _prove(leaves, logs[0], _paths(logs[1:], of_source.select("tree", "at", "path"), levels), levels)
    found = proofs.join(of_source.select("tree", "subroot"), "tree")
    return found.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
