"""Mix sources of documents to target weights by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it. The
rates are those closest to 1 in relative entropy that give each source its
target number of words and never exceed ``most``:
``rate = min(most, exp(tilt * size))`` with one tilt per source. A tilt is the
root of the convex dual's gradient, found by Newton's method, and all sources
are solved at once, each from its table of distinct document sizes. Rates are
then rounded into whole copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.numbering import number_within
from memberlens.sources.workspace import store

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: More than Newton with a bisection fallback needs to reach double precision.
NEWTON_STEPS = 60
#: Tasks among which the sources are dealt.
SOLVERS = 64


def word_count(text: Column) -> Column:
    """Words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Append ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    split ``share`` times all words by them. No target exceeds ``most`` times
    its source; what is cut off goes to the others by weight. The sources still
    below their limit all end at the same ``level`` per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.select(
        "source",
        "source_size",
        F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (F.col("source_size") * most).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    cut = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) * share - cut) / open_weight)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _rate(tilt: Column, size: Column, scale: Column, most: float) -> Column:
    return F.least(F.lit(most), F.exp(tilt * size / scale))


def _tilt(sizes: Column, scale: Column, total: Column, target: Column, most: float) -> Column:
    """Root of ``sum(n * size * rate) = target``, kept within a shrinking bracket."""
    least = F.array_min(F.transform(sizes, lambda s: s["size"])) / scale
    low = F.least(F.lit(0.0), F.log(target / total) / least)
    high = F.log(F.lit(most)) / least

    def state(tilt: Column, low: Column, high: Column) -> Column:
        return F.struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"))

    def add(tilt: Column):
        def one(acc: Column, s: Column) -> Column:
            rate = _rate(tilt, s["size"], scale, most)
            words = s["n"] * s["size"] * rate
            slope = F.when(rate < most, words * s["size"] / scale).otherwise(0.0)
            return F.struct((acc["words"] + words).alias("words"), (acc["slope"] + slope).alias("slope"))

        return one

    def move(at: Column, sums: Column) -> Column:
        over = sums["words"] > target
        low, high = F.when(over, at["low"]).otherwise(at["tilt"]), F.when(over, at["tilt"]).otherwise(at["high"])
        newton = at["tilt"] - (sums["words"] - target) / F.nullif(sums["slope"], F.lit(0.0))
        return state(F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2), low, high)

    zero = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        state((low + high) / 2, low, high),
        lambda at, _: _let(F.aggregate(sizes, zero, add(at["tilt"])), lambda sums: move(at, sums)),
        lambda at: at["tilt"],
    )


def _round(rated: Column) -> Column:
    """Copies of each size class, largest first: what rounding leaves over is carried to smaller documents."""

    def one(acc: Column, s: Column) -> Column:
        due = acc["due"] + s["n"] * s["size"] * s["rate"]
        whole = s["n"] * F.floor(s["rate"])
        copies = F.greatest(whole, F.least(whole + s["n"], F.round(due / s["size"]).cast("long")))
        return F.struct(
            (due - copies * s["size"]).alias("due"),
            F.concat(acc["out"], F.array(F.struct(s["size"].alias("size"), s["n"].alias("n"), copies.alias("copies")))).alias("out"),
        )

    start = F.struct(F.lit(0.0).alias("due"), F.expr("cast(array() as array<struct<size:bigint,n:bigint,copies:bigint>>)").alias("out"))
    return F.aggregate(rated, start, one, lambda acc: acc["out"])


def size_copies(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Copies to take of all documents of one source and size, from rows of ``source`` and ``size``.

    Works on the distinct sizes of each source, whose number is bounded by the
    longest document, not by the number of documents. Empty documents have no
    words to balance and get no row of their own, except that a source of empty
    documents keeps one row with NULL ``size``.
    """
    classes = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    filled = F.when(F.col("size") > 0, F.struct("size", "n"))
    by_source = classes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.sort_array(F.collect_list(filled), asc=False).alias("sizes"),
    )
    by_source = store(by_source, "sources")
    # The targets need all sources together, but only their names and sizes; each source is then solved in a task of its own.
    goals = store(source_targets(by_source.select("source", "source_size"), weights, share, float(most)), "targets")
    known = goals.join(by_source.select(F.col("source").alias("_of"), "sizes"), F.col("source").eqNullSafe(F.col("_of")))
    known = known.repartition(SOLVERS, "source")
    scale = F.col("source_size") / F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s["n"])
    at_limit = F.col("target") >= F.col("source_size") * most * (1 - 1e-12)
    tilt = _tilt(F.col("sizes"), F.col("_scale"), F.col("source_size"), F.col("target"), float(most))
    solved = known.withColumn("_scale", scale).withColumn("_tilt", F.when(~at_limit, tilt))
    # A source at its limit has no finite tilt: NULL, for which the rate is ``most``.
    rate = lambda size: _rate(F.col("_tilt"), size, F.col("_scale"), float(most))
    rated = F.transform("sizes", lambda s: F.struct(s["size"].alias("size"), s["n"].alias("n"), rate(s["size"]).alias("rate")))
    rounded = solved.select("source", "source_size", "target", F.explode_outer(_round(rated)).alias("class"))
    return rounded.select("source", "source_size", "target", "class.size", "class.n", "class.copies")


def add_copies(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2
) -> DataFrame:
    """Append ``copies``, how often the mix takes a document, with its source's size and target.

    ``documents`` holds ``doc_id``, ``source`` and ``size`` in words, and is
    read several times. Within a source, documents of one size differ by at
    most one copy; which of them get the extra one follows from their ids, so
    reruns agree. Empty documents are kept once. NULL is a source of its own.
    """
    plan = store(size_copies(documents, weights, share, most), "copies")
    numbered = number_within(documents, ["source", "size"], ["doc_id"], "_rank", buckets=32)
    classes = plan.select(*(F.col(c).alias(f"_{c}") for c in ("source", "size", "n", "copies"))).where("_size is not null")
    per_source = plan.select(F.col("source").alias("_s"), "source_size", "target").distinct()
    joined = numbered.join(classes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    joined = joined.join(per_source, F.col("source").eqNullSafe(F.col("_s")), "left")
    extra = F.when(F.col("_rank") < F.col("_copies") % F.col("_n"), 1).otherwise(0)
    copies = F.coalesce(F.expr("_copies div _n") + extra, F.lit(1)).cast("int")
    return joined.select(*documents.columns, "source_size", "target", copies.alias("copies"))


def mix_report(documents: DataFrame) -> DataFrame:
    """Words the default mix takes of each document, with its source's size and target."""
    sizes = store(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = add_copies(sizes)
    return mixed.select(
        "doc_id", "size", "source_size", F.col("target").cast("double"), (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The default mix itself: each document's row as often as the mix takes it, all columns kept."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mixed = add_copies(rows)
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
