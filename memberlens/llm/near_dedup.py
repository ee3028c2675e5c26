"""Find near-duplicate documents with HyperMinHash sketches.

A sketch splits a document's shingle hashes into buckets and keeps, of each
bucket's smallest hash, only its leading-zero count and the next few bits: 16
bits a bucket. Sketches propose pairs (bands of equal registers) and estimate
their similarity; full shingle sets then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.shingles import mix, shingle_sets, text_id
from memberlens.operators.components import connected_components
from memberlens.sources.workspace import store

BAND = 5
#: With 32 bands, a pair at similarity 0.8 shares none with probability 3e-6.
BANDS = 32
REGISTERS = BANDS * BAND
MANTISSA = 10
#: Standard errors below the limit at which an estimate rules a pair out.
MARGIN = 4.0
#: Texts compared with each other at once on full sets.
BLOCK = 512
#: Pairs of sketches compared in one step.
SMALL = 1024
#: Texts or full sets handed to Python at once.
TEXTS = 512
#: Distinct hashes whose place in a block's sets is laid out at once.
COLUMNS = 1 << 13


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a sorted set of 64-bit hashes; 0 marks a bucket without any."""
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    bucket, first = np.unique(mix(hashes) % np.uint64(REGISTERS), return_index=True)
    fraction, exponent = np.frexp(hashes[first].astype(np.float64))
    zeros = np.minimum(64 - exponent, 62)
    bits = np.minimum((fraction * 2 - 1) * (1 << MANTISSA), (1 << MANTISSA) - 1).astype(np.int64)
    registers[bucket.astype(np.int64)] = ((zeros + 1) << MANTISSA) + bits
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key per band of each row, which ends in the band's number; an empty register takes the value of the next filled one."""
    at = np.arange(REGISTERS)
    filled = np.where(np.concatenate([registers, registers], axis=1) > 0, np.arange(2 * REGISTERS), 2 * REGISTERS)
    following = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS] % REGISTERS
    dense = np.take_along_axis(registers, following, axis=1).astype(np.uint64)
    keys = np.broadcast_to(at[::BAND].astype(np.uint64), (len(registers), REGISTERS // BAND))
    for place in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + dense[:, place::BAND])
    return (keys - keys % np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def met_first(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the first that the rows of ``a`` and ``b``, the band keys of two sketches each, have in common."""
    same = a == b
    return same.any(axis=1) & (same.argmax(axis=1) == key % BANDS)


def estimate(agree: np.ndarray, used: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of sketches from their equal and their used registers, corrected for chance, and its standard error at 0.8."""
    used = np.maximum(used, 1)
    # Two minima of rates r and s fall into one cell of relative width w with probability w * r * s / (r + s)^2.
    chance = 0.72 / (1 << MANTISSA) * size_a * size_b / (size_a + size_b) ** 2
    return (agree / used - chance) / (1 - chance), np.sqrt(0.16 / used)


def possible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of a sketch on the left and one on the right may be similar enough, as a matrix."""
    right = np.where(b > 0, b, 0xFFFF).astype(np.uint16)  # a register without a hash equals none on the left
    if len(a) * len(b) <= SMALL:
        agree = (a[:, None] == right).sum(axis=2)
    else:
        agree = np.zeros((len(a), len(b)), dtype=np.uint8)
        same = np.empty(agree.shape, dtype=bool)
        for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(right.T), strict=True):
            np.equal(x[:, None], y, out=same)
            agree += same.view(np.uint8)
    unused = (a == 0).astype(np.float32) @ (b == 0).astype(np.float32).T
    size_a = size_a[:, None]
    found, error = estimate(agree, REGISTERS - unused, size_a, size_b)
    # The smaller set's share of the larger one bounds their similarity.
    return (found >= percent / 100 - MARGIN * error) & (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b))


def document_sketches(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_id``, shingle count, two checksums that identify the shingle set, and registers (NULL without words)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for hashes in shingle_sets(batch["text"].tolist(), words):
                total, other = hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)
                registers = sketch(hashes).tobytes() if len(hashes) else None
                rows.append((len(hashes), int(total.view(np.int64)), int(other.view(np.int64)), registers))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "registers"])
            yield out.assign(doc_id=batch["doc_id"], text_id=batch["text_id"])

    schema = "n_shingles long, set_a long, set_b long, registers binary, doc_id long, text_id binary"
    return documents.select("doc_id", text_id(), "text").mapInPandas(read, schema)


def _bands(sketches: DataFrame) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                keys = band_keys(_registers(part["registers"]))
                yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(part["id"].to_numpy(), keys.shape[1])})

    return sketches.select("id", "registers").mapInPandas(split, "key long, id long")


def _shared_keys(bands: DataFrame) -> DataFrame:
    """Band keys of several members: how many, the first and last of their ids, all ids combined by XOR, and a digest of them."""
    id_ = F.col("id")
    sizes = bands.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.min(id_).alias("first"), F.max(id_).alias("last"),
        F.bit_xor(id_).alias("combined"), F.bit_xor(F.xxhash64(id_)).alias("digest"))
    return sizes.where("members > 1")


def _small_pairs(keys: DataFrame) -> DataFrame:
    """All pairs of the keys with two or three members."""
    two = keys.where("members <= 3").select(F.col("first").alias("a"), F.col("last").alias("b"))
    third = F.col("combined").bitwiseXOR(F.col("first")).bitwiseXOR(F.col("last"))
    three = keys.where("members = 3").select("first", third.alias("middle"), "last")
    return two.union(three.select("first", "middle")).union(three.select("middle", "last"))


def _neighbours(bands: DataFrame) -> DataFrame:
    """Pairs that follow each other, or nearly, within a band's key.

    Keys are sorted by range together with a random order, so that a key with a
    large part of all rows is spread over tasks. Each key has an order of its
    own: members of a large group meet new partners in every band.
    """

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            key, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
            fresh = 0 if last is None else len(last)
            for step in (1, 2):
                here = np.flatnonzero(key[step:] == key[:-step]) + step
                here = here[here >= fresh]
                yield pd.DataFrame({"a": np.minimum(ids[here], ids[here - step]), "b": np.maximum(ids[here], ids[here - step])})
            last = rows.iloc[-2:]

    ranged = bands.select("key", F.xxhash64("key", "id").alias("order"), "id")
    ranged = ranged.repartitionByRange("key", "order").sortWithinPartitions("key", "order")
    return ranged.mapInPandas(pair, "a long, b long").where("a < b")


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimated similarity does not rule them out, with the estimate."""

    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        a, b = _registers(a), _registers(b)
        agree, used = ((a == b) & (a > 0)).sum(axis=1), ((a > 0) | (b > 0)).sum(axis=1)
        found, error = estimate(agree, used, size_a.to_numpy(float), size_b.to_numpy(float))
        return pd.Series(np.where(found >= percent / 100 - MARGIN * error, found, np.nan))

    sides = [sketches.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}")) for x in "ab"]
    scored = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("score", score("ra", "rb", "na", "nb"))
    return scored.select("a", "b", "score").where(~F.isnan("score"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    sides = [sets.select(F.col("id").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab"]
    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").where(linked("ha", "hb")).select("a", "b")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right."""
    sets = [*left, *right]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    repeated = count > 1
    row, column = row[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, int(repeated.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += (held[: len(left)] @ held[len(left) :].T).astype(np.int64)
    return common


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows with every group of ``keys`` in one piece, and where each group starts."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            values = rows[keys].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
            if starts[-1]:
                yield rows.iloc[: starts[-1]], starts[:-1]
            held = rows.iloc[starts[-1] :]
    if held is not None:
        yield held, np.array([0])


def _within_keys(crowded: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Members of crowded band keys that may be similar to one of another group, block against block.

    Members of a key's largest group are linked already. Every other member is
    compared with all members on sketches, in blocks against blocks. Only those
    with a possible partner outside their own of the ``groups`` found so far
    remain for a comparison on full sets, and only in the first key that the two
    share, so that full sets are not moved once per shared key.
    """
    grouped = crowded.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
    grouped = store(grouped.select("key", "id", F.coalesce("component", "id").alias("component")), "crowded")
    largest = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    largest = largest.agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("most"))
    lanes = largest.where("most.n < members").select(
        "key",
        F.col("most.component").alias("largest"),
        F.ceil(F.col("members") / BLOCK).alias("blocks"),
        F.ceil((F.col("members") - F.col("most.n")) / BLOCK).alias("lanes"),
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    rows = grouped.join(store(lanes, "lanes"), "key")
    members = rows.select("key", "id", "component", part("blocks").alias("block"), every("lanes").alias("lane"))
    visitors = rows.where("component <> largest")
    visitors = visitors.select("key", "id", "component", part("lanes").alias("lane"), every("blocks").alias("block"))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_groups(batches, BLOCK_OF):
            registers, sizes = _registers(rows["registers"]), rows["n_shingles"].to_numpy(float)
            component, visits = rows["component"].to_numpy(), rows["visits"].to_numpy()
            keys = rows["key"].to_numpy()
            kept = np.zeros(len(rows), dtype=bool)
            for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
                own = np.arange(start, end)
                one, other = own[visits[own]], own[~visits[own]]
                if len(one) and len(other):
                    near = possible(registers[one], registers[other], sizes[one], sizes[other], percent)
                    near &= component[one, None] != component[other]
                    one, other, near = one[near.any(axis=1)], other[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
                    bands = band_keys(registers[one]), band_keys(registers[other])
                    left, right = np.nonzero(near)
                    for at in range(0, len(left), PAIRS):
                        a, b = left[at : at + PAIRS], right[at : at + PAIRS]
                        here = met_first(bands[0][a], bands[1][b], keys[start])
                        kept[one[a[here]]] = kept[other[b[here]]] = True
            found = rows.loc[kept, [*BLOCK_OF, "id", "component", "visits"]]
            # A member that visits its own block is listed once, so that its set is moved there once.
            yield found.assign(stays=~found["visits"]).groupby([*BLOCK_OF, "id", "component"], as_index=False).any()

    both = members.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)))
    dealt = both.join(classes.select("id", "registers", "n_shingles"), "id").repartition(*BLOCK_OF).sortWithinPartitions(*BLOCK_OF)
    return dealt.mapInPandas(screen, "key long, block long, lane long, id long, component long, visits boolean, stays boolean")


BLOCK_OF = ["key", "block", "lane"]
#: Pairs whose band keys are compared at once.
PAIRS = 1 << 14


def _linked_groups(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups, from the members that :func:`_within_keys` found, compared on full sets.

    A block gives one link per group that it joins to another, however many pairs do.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        visitors, members = rows[rows["visits"]], rows[rows["stays"]]
        sides = [[np.frombuffer(x, np.uint64) for x in side["hashes"]] for side in (visitors, members)]
        common = overlaps(*sides)
        sizes = [np.array([len(x) for x in side]) for side in sides]
        near = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        at, to = np.nonzero(near)
        groups, place = np.unique(np.concatenate([visitors["component"].to_numpy()[at], members["component"].to_numpy()[to]]), return_inverse=True)
        one, other = np.split(place, 2)
        reached = np.arange(len(groups))
        while (reached[one] != reached[other]).any():
            smaller = np.minimum(reached[one], reached[other])
            np.minimum.at(reached, one, smaller)
            np.minimum.at(reached, other, smaller)
        joined = np.flatnonzero(reached != np.arange(len(groups)))
        return pd.DataFrame({"a": groups[reached[joined]], "b": groups[joined]}, dtype=np.int64)

    return near.join(sets, "id").groupBy(*BLOCK_OF).applyInPandas(compare, "a long, b long")


def _sets(documents: DataFrame, classes: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Full shingle sets (``id``, ``hashes``) of the classes with the given ``ids``, read from one document each."""
    involved = classes.select("id", F.col("first.doc_id").alias("_doc"), F.col("first.text_id").alias("_text")).join(ids.distinct(), "id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [x.tobytes() for x in shingle_sets(batch["text"].tolist(), words)]
            yield pd.DataFrame({"id": batch["id"], "hashes": hashes})

    same_text = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text"))
    texts = documents.select("doc_id", text_id(), "text").join(involved, same_text).select("id", "text")
    return store(texts.mapInPandas(read, "id long, hashes binary").dropDuplicates(["id"]), "sets", python_rows=TEXTS)


def _labelled(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_id`` and ``n_shingles`` of each document, and ``first``: the document that its component keeps.

    ``first`` has the smallest ``doc_id``, or none if no document of the component has one; it is NULL for texts without words.
    """
    sketches = store(document_sketches(documents, words), "sketches", python_rows=TEXTS)
    same_set = ["n_shingles", "set_a", "set_b"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    classes = sketches.where("registers is not null").groupBy(*same_set).agg(first, F.any_value("registers").alias("registers"))
    classes = store(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    bands = store(_bands(classes), "bands")
    keys = store(_shared_keys(bands), "band-keys")
    crowded = store(bands.join(keys.where("members > 3").select("key"), "key"), "crowded")
    likely = store(_likely(_small_pairs(keys).union(_neighbours(crowded)).distinct(), classes, percent), "likely")

    best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("score"), "a"))
    likeliest = store(likely.withColumn("_place", best).where("_place <= 3"), "likeliest")
    ends = lambda pairs: pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    # Sets of all that may be compared below, so that the texts are brought together only once.
    sets = _sets(documents, classes, ends(likely).union(crowded.select("id")), words)
    linked = store(_confirmed(likeliest, sets, percent), "links", python_rows=TEXTS)
    groups = store(connected_components(linked), "groups")

    # Keys of the same members propose the same pairs: the one of the first band is enough.
    band = F.pmod("key", F.lit(BANDS))
    different = keys.where("members > 3").groupBy("members", "digest").agg(F.min_by("key", band).alias("key")).select("key")
    near = store(_within_keys(crowded.join(different, "key").select("key", "id"), groups, classes, percent), "near")
    of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"c{x}"))
    apart = likely.join(of("a"), "a", "left").join(of("b"), "b", "left").where("coalesce(ca, a) <> coalesce(cb, b)")
    more = store(_linked_groups(near, sets, percent).union(_confirmed(apart, sets, percent)), "more-links", python_rows=TEXTS)
    found = store(connected_components(linked.union(more)), "components")

    heads = found.join(classes.select(F.col("id").alias("node"), "first"), "node").groupBy("component").agg(F.min("first").alias("head"))
    found = found.join(heads, "component").select(F.col("node").alias("id"), "head")
    labelled = classes.join(found, "id", "left")
    labelled = labelled.select(*(F.col(c).alias(f"_{c}") for c in same_set), F.coalesce("head", "first").alias("first"))
    rows = sketches.drop("registers").join(labelled, [F.col(c) == F.col(f"_{c}") for c in same_set], "left")
    return rows.select("doc_id", "text_id", "n_shingles", "first")


def _kept() -> Column:
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("text_id").eqNullSafe(F.col("first.text_id"))
    return F.col("first").isNull() | same


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets of distinct ``words``-word shingles overlap by
    ``percent`` of their union or more are linked, and ``component_id`` is the
    smallest ``doc_id`` reachable over links. ``kept`` marks that document. A
    text of fewer words is one shingle; NULL, empty and blank texts have none
    and link with nothing. Rows are told apart by their text as well, so that a
    ``doc_id`` may be missing or repeated.

    Equal sets are merged before any comparison. Of the rest, sketches propose
    each document's partners band by band, and the likeliest are confirmed
    first. Documents that share a band key with many others are then compared
    with all of those that are not in their group yet.
    """
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _labelled(documents, words, percent).select("doc_id", "n_shingles", component, _kept().alias("kept"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near-duplicates of a document with a smaller ``doc_id``, and without repeated rows.

    Rows are repeated if ``doc_id`` and text are equal. Rows with neither a ``doc_id`` nor words all stay.
    """
    dropped = _labelled(documents, words, percent).where(~_kept()).select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    rows = documents.select(F.struct("*").alias("_row"), "doc_id", text_id())
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text"))
    told_apart = F.col("doc_id").isNotNull() | F.coalesce(F.col("_row.text").rlike(r"[^\x09-\x0D ]"), F.lit(False))
    named = rows.where(told_apart).join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text_id"])
    return named.union(rows.where(~told_apart)).select(*(F.col("_row")[c].alias(c) for c in documents.columns))
