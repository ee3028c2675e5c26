"""Group near-identical vectors of one label by cosine, with a small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.graph_index import Graph
from memberlens.operators.components import connected_components
from memberlens.sources.workspace import store

#: Below the limit by more than single-precision rounding; double precision decides.
ROUNDING = 1e-5
QUERIES = 512
#: Parts in which rows of equal vectors are merged.
SLICES = 64


def _unpack(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.float32).reshape(len(ids), -1)


def _unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest node reachable from each of ``count`` nodes over the edges ``a``, ``b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _distinct(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different vectors of each label, and which of them each row holds.

    The first are ``vec_id`` (the smallest of equal ones), ``copies``, ``label``,
    ``embedding`` and ``size``; the second ``vec_id``, ``first`` and ``copies``.
    Equal vectors are merged in slices of their rows first, so a vector on a
    third of all rows is spread over tasks here and on the way back.
    """
    known = [F.xxhash64("label", "embedding").alias("h0"), F.xxhash64("embedding", "label").alias("h1")]
    hashed = store(vectors.select("vec_id", "label", *known, F.pmod(F.xxhash64("vec_id"), F.lit(SLICES)).alias("slice"), "embedding"), "vectors")
    sliced = hashed.groupBy("h0", "h1", "slice").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
    merged = sliced.groupBy("h0", "h1").agg(F.min("first").alias("first"), F.sum("n").alias("copies"))
    of_slice = sliced.select("h0", "h1", "slice").join(merged, ["h0", "h1"])
    rows = store(hashed.select("vec_id", "h0", "h1", "slice").join(of_slice, ["h0", "h1", "slice"]).select("vec_id", "first", "copies"), "copies")
    firsts = rows.where("vec_id = first").select("vec_id", "copies")
    return hashed.join(firsts, "vec_id").select("vec_id", "copies", "label", "embedding", F.size("embedding").alias("size")), rows


def _shards(vectors: DataFrame, shard_rows: int, limit: float, recall: float) -> DataFrame:
    """One row per shard: its vectors and its graph, with a beam wide enough to pass the recall audit."""
    counts = vectors.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    placed = vectors.join(counts, "label").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        graph = Graph.build(_unit(values).astype(np.float32))
        graph.widen(limit - ROUNDING, recall)
        first = rows.iloc[0]
        ids, copies = (rows[c].to_numpy(np.int64).tobytes() for c in ("vec_id", "copies"))
        packed = (first["label"], first["shard"], first["shards"], ids, copies, values.tobytes(), graph.dump())
        return pd.DataFrame([packed], columns=["label", "shard", "shards", "ids", "copies", "vectors", "graph"])

    schema = "label int, shard long, shards long, ids binary, copies binary, vectors binary, graph binary"
    return placed.groupBy("label", "size", "shard").applyInPandas(build, schema)


def _search(pairs: DataFrame, limit: float) -> DataFrame:
    """Links between the vectors of two shards: per vector its number of links, copies counted, and a vector it is connected with."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                own, values = _unpack(pair.ids, pair.vectors)
                others, other_values = _unpack(pair.other_ids, pair.other_vectors)
                if values.shape[1] != other_values.shape[1]:
                    continue
                exact, other_exact = _unit(values), _unit(other_values)
                graph = Graph.load(exact.astype(np.float32), pair.graph)
                found = []
                for at in range(0, len(others), QUERIES):
                    if not graph.beam:  # compared in full, in double precision at once
                        query, node = np.nonzero(other_exact[at : at + QUERIES] @ exact.T >= limit)
                        found.append(np.stack([query + at, node]))
                        continue
                    query, node = graph.within(other_exact[at : at + QUERIES].astype(np.float32), limit - ROUNDING)
                    query = query + at
                    cosine = np.einsum("nd,nd->n", other_exact[query], exact[node])
                    found.append(np.stack([query, node])[:, cosine >= limit])
                query, node = np.concatenate(found, axis=1)
                if pair.shard == pair.other:  # a link may be found from one side only
                    low, high = np.minimum(query, node), np.maximum(query, node)
                    query, node = np.divmod(np.unique((low * len(own) + high)[low < high]), len(own))
                ids = np.concatenate([own, others])
                ends = np.concatenate([node, query + len(own) * (pair.shard != pair.other)])
                half = len(ends) // 2
                copies = np.frombuffer(pair.copies + pair.other_copies, np.int64)
                partner = copies[np.concatenate([ends[half:], ends[:half]])]
                count = np.zeros(len(ids), dtype=np.int64)
                np.add.at(count, ends, partner)
                linked = np.flatnonzero(count)
                root = _roots(ends[:half], ends[half:], len(ids))
                yield pd.DataFrame({"vec_id": ids[linked], "links": count[linked], "with": ids[root[linked]]})

    return pairs.mapInPandas(search, "vec_id long, links long, with long")


def near_duplicate_vectors(
    vectors: DataFrame, limit: float = 0.98, shard_rows: int = 8192, recall: float = 0.99
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` holds ``vec_id`` (distinct), ``embedding`` and ``label``. Two vectors of one label
    are linked if their cosine is at least ``limit`` in double precision. NULL
    labels, NULL or zero vectors and vectors with NULL or non-finite components
    link with nothing. ``component_id`` is the smallest id reachable over links.

    The vectors of a label are dealt to shards of about ``shard_rows``, each
    with a graph index. Every shard is searched for the vectors of its own and
    of each earlier shard of the label, so each pair is compared once. A shard
    widens its search until a sample finds ``recall`` of the links that a full
    comparison of the sample finds, and is compared in full where that does not
    help. Equal vectors are merged before and counted by number. Only counts and one
    connecting link per vector leave a search, so a group of near copies costs no rows per pair.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    different, copies = _distinct(usable)
    shards = store(_shards(different, shard_rows, limit, recall), "shards")
    others = shards.select("label", F.col("shard").alias("other"), F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors"))
    partners = others.join(shards.groupBy("label").agg(F.max("shards").alias("n")), "label")
    partners = partners.withColumn("shard", F.explode(F.sequence("other", F.col("n") - 1))).drop("n")
    pairs = shards.drop("shards").join(partners, ["label", "shard"])
    found = store(_search(pairs, limit), "links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("with").alias("b")))
    linked = links.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").withColumnRenamed("vec_id", "first")
    joined = rows.select("vec_id").join(copies, "vec_id", "left").join(linked, "first", "left")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("component", "first", "vec_id")
    return joined.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
