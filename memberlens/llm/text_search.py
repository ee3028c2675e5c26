"""Exact BM25 top-k search over shards of an inverted index with block-max pruning.

Frequent words would make a search read most postings of a shard. Instead,
each shard keeps the highest impact of every frequent word in each block of
neighbouring documents. Rare words are scored in full, and the bounds of the
frequent ones are added: only documents whose sum reaches the k-th best score
are scored exactly, so the others cannot change the result. Word weights come
from all documents, which makes scores comparable across shards and the merged
result exact.

Queries are dealt into slices. The task of a slice reads one stored shard after
the other and keeps the best documents found so far, so that neither queries
nor results are copied for each shard, and later shards start with a high bar.
Shards and texts go to Python a few at a time, which bounds a task's memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.shingles import words_by_text
from memberlens.sources.workspace import store

K1, B = 1.2, 0.75
#: Documents that share a bound.
BLOCK = 16
#: A word in more than this part of a shard's documents is frequent.
FREQUENT = 0.15
#: Documents scored first, per result asked for, to learn what the others must reach.
PROBES = 8
#: Queries whose bounds are computed at once.
QUERIES = 256
#: Words of documents, each counted once per document, after which a shard is full.
SHARD_WORDS = 1 << 19
#: Query words in a slice, which its task holds in memory.
SLICE_WORDS = 1 << 19
#: Texts handed to Python at once.
TEXTS = 512
#: Shards handed to Python at once where only their terms are read.
TERMS = 8
#: Bytes of the index read at once.
ROW_GROUP = 16 << 20
INDEX = "documents long, words long, ids binary, lengths binary, terms binary, sizes binary, docs binary, counts binary"


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def index_row(ids: list[int], terms: list[np.ndarray], counts: list[np.ndarray], lengths: list[int]) -> pd.DataFrame:
    """A shard's postings by term, as one row of :data:`INDEX`."""
    ids, lengths = np.array(ids, np.int64), np.array(lengths, np.int64)
    order = np.lexsort((ids, lengths))  # neighbours of like length have like impacts, which tightens the bounds
    doc = np.repeat(np.arange(len(order), dtype=np.int32), [len(terms[at]) for at in order])
    term = np.concatenate([terms[at] for at in order])
    by_term = np.argsort(term, kind="stable")
    distinct, sizes = np.unique(term, return_counts=True)
    columns = (ids[order], lengths[order], distinct, sizes, doc[by_term], np.concatenate([counts[at] for at in order])[by_term])
    row = (len(ids), lengths.sum(), *(column.tobytes() for column in columns))
    return pd.DataFrame([row], columns=[column.split()[0] for column in INDEX.split(", ")])


def build_index(documents: DataFrame, shard_documents: int) -> DataFrame:
    """Rows of :data:`INDEX`, each for up to ``shard_documents`` documents that are read together, fewer if they are long."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, words in zip(batch["doc_id"], words_by_text(batch["text"].tolist()), strict=True):
                terms, counts = np.unique(words.view(np.int64), return_counts=True)
                held.append((doc_id, terms, counts.astype(np.int32), len(words)))
                size += len(terms)
                if len(held) == shard_documents or size >= SHARD_WORDS:
                    yield index_row(*zip(*held, strict=True))
                    held, size = [], 0
        if held:
            yield index_row(*zip(*held, strict=True))

    return documents.select("doc_id", "text").mapInPandas(build, INDEX)


class Shard:
    """Postings of one shard's rare words, and impacts and bounds of its frequent ones."""

    def __init__(self, row: dict[str, pa.Scalar], mean_length: float):
        read = lambda name, dtype: np.frombuffer(row[name].as_buffer(), dtype)
        self.ids, self.terms, self.size = read("ids", np.int64), read("terms", np.int64), read("sizes", np.int64)
        self.doc, count = read("docs", np.int32), read("counts", np.int32)
        self.first = np.cumsum(self.size) - self.size
        norm = K1 * (1 - B + B * read("lengths", np.int64) / mean_length)
        self.impact = count * (K1 + 1) / (count + norm[self.doc])
        frequent = np.flatnonzero(self.size > max(BLOCK, FREQUENT * len(self.ids)))
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.frequent = np.zeros((-(-len(self.ids) // BLOCK) * BLOCK, len(frequent)))
        for column, at in enumerate(frequent):
            postings = slice(self.first[at], self.first[at] + self.size[at])
            self.frequent[self.doc[postings], column] = self.impact[postings]
        self.most = self.frequent.reshape(len(self.frequent) // BLOCK, BLOCK, len(frequent)).max(axis=1)

    def _known(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), dtype=bool)
        return place[known], weights[known]

    def improve(self, best: list[tuple[np.ndarray, np.ndarray]], queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
        """Add this shard's documents to ``best``: ids and scores of the ``k`` best so far for each (terms, weights).

        Ties go to the smaller id.
        """
        found = [self._known(*query) for query in queries]
        wanted = np.zeros((self.frequent.shape[1], len(found)))
        for at, (place, weights) in enumerate(found):
            column = self.column[place]
            wanted[column[column >= 0], at] = weights[column >= 0]
        bounds = self.most @ wanted
        for at, (place, weights) in enumerate(found):
            rare = self.column[place] < 0
            sizes = self.size[place[rare]]
            postings = _spread(self.first[place[rare]], sizes)
            scores = np.bincount(self.doc[postings], np.repeat(weights[rare], sizes) * self.impact[postings], len(self.ids))
            most = (scores + np.repeat(bounds[:, at], BLOCK)[: len(scores)]) * (1 + 1e-9)
            exact = lambda docs, scores=scores, at=at: scores[docs] + self.frequent[docs] @ wanted[:, at]
            ids, values = best[at]
            least = 0.0
            if len(ids) == k:
                least = values[-1] - 1e-9  # they are rounded
            elif len(most) > PROBES * k:
                least = np.partition(exact(np.argpartition(-most, PROBES * k)[: PROBES * k]), -k)[-k]
            docs = np.flatnonzero((most >= least) & (most > 0))
            more = exact(docs)
            docs, more = docs[more > 0], more[more > 0].round(9)  # so that equal texts tie in every shard
            if len(docs):
                ids, values = np.concatenate([ids, self.ids[docs]]), np.concatenate([values, more])
                order = np.lexsort((ids, -values))[:k]
                best[at] = ids[order], values[order]


def _query_terms(queries: DataFrame) -> DataFrame:
    """One row per query and distinct term; of several texts with one ``doc_id``, one counts."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [np.unique(words.view(np.int64)).tolist() for words in words_by_text(batch["text"].tolist())]
            yield pd.DataFrame({"query_id": batch["doc_id"], "terms": terms})

    read_ = queries.select("doc_id", "text").mapInPandas(read, "query_id long, terms array<long>")
    return read_.dropDuplicates(["query_id"]).select("query_id", F.explode("terms").alias("term"))


def _frequencies(index: DataFrame) -> DataFrame:
    """Documents per term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for terms, sizes in zip(batch["terms"], batch["sizes"], strict=True):
                yield pd.DataFrame({"term": np.frombuffer(terms, np.int64), "n": np.frombuffer(sizes, np.int64)})

    return index.select("terms", "sizes").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def _weighted(queries: DataFrame, index: DataFrame, total: int) -> DataFrame:
    """Queries with their terms' inverse document frequencies over all documents."""
    df = _query_terms(queries).join(_frequencies(index), "term")
    weight = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    pairs = df.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("pairs"))
    return pairs.select("query_id", F.col("pairs.term").alias("query_terms"), F.col("pairs.weight").alias("weights"))


def _slices(asked: DataFrame) -> DataFrame:
    """Queries in one row per slice: their ids, how many terms each has, and all terms and weights in a row."""
    words = asked.agg(F.sum(F.size("query_terms"))).first()[0] or 0
    slices = max(2 * asked.sparkSession.sparkContext.defaultParallelism, -(-words // SLICE_WORDS))
    dealt = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices))).repartitionByRange(slices, "slice")
    held = dealt.groupBy("slice").agg(F.collect_list(F.struct("query_id", "query_terms", "weights")).alias("held"))
    return held.select(
        "slice",
        F.col("held.query_id").alias("query_ids"),
        F.transform("held", lambda query: F.size(query["query_terms"])).alias("query_sizes"),
        F.flatten("held.query_terms").alias("query_terms"),
        F.flatten("held.weights").alias("weights"),
    )


def search(documents: DataFrame, queries: DataFrame, k: int = 10, shard_documents: int = 16384) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Both tables hold ``doc_id`` and ``text``; whole texts are used, a query's
    repeated words count once. Ties go to the smaller ``doc_id``. A NULL or
    empty text matches nothing, a query without a match has no row, and rows
    without a ``doc_id`` are left out.
    """
    index = build_index(documents.where("doc_id is not null"), shard_documents)
    index = store(index, "text-index", compression="zstd", row_group=ROW_GROUP, python_rows=TEXTS)
    total, words = index.agg(F.sum("documents"), F.sum("words")).first()
    mean = (words or 1) / (total or 1)
    asked = store(_weighted(queries.where("doc_id is not null"), index, total or 0), "queries", python_rows=TERMS)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, tuple] = {}

        def meet(batch: pa.RecordBatch) -> None:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                number = at["slice"].as_py()
                if number not in slices:
                    ids, sizes, terms, weights = (np.array(at[x].values) for x in ("query_ids", "query_sizes", "query_terms", "weights"))
                    ends = np.cumsum(sizes)[:-1]
                    none = np.empty(0, np.int64), np.empty(0)
                    slices[number] = ids, list(zip(np.split(terms, ends), np.split(weights, ends), strict=True)), [none] * len(ids)
                shard, (_, asked, best) = Shard(at, mean), slices[number]
                for start in range(0, len(asked), QUERIES):
                    part = best[start : start + QUERIES]
                    shard.improve(part, asked[start : start + QUERIES], k)
                    best[start : start + QUERIES] = part

        deque(map(meet, batches), maxlen=0)  # which holds no batch while the next one is read
        for ids, _, best in slices.values():
            found = [len(docs) for docs, _ in best]
            ranks = _spread(np.ones(len(found), np.int64), np.array(found)).astype(np.int32)
            columns = np.repeat(ids, found), ranks, *(np.concatenate(side) for side in zip(*best, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "rank", "doc_id", "score"])

    # Each slice meets the whole index, which its task reads shard by shard. Its queries come with the first shard only.
    shards = index.drop("documents", "words").coalesce(1).withColumn("place", F.monotonically_increasing_id())
    met = shards.hint("shuffle_replicate_nl").crossJoin(_slices(asked))
    once = {name: F.when(F.col("place") == 0, F.col(name)) for name in ("query_ids", "query_sizes", "query_terms", "weights")}
    found = met.withColumns(once).drop("place").mapInArrow(answer, "query_id long, rank int, doc_id long, score double")
    return store(found, "found", python_rows=1)
