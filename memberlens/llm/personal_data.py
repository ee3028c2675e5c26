"""Find personal data in texts: well-formed identifiers, and others that stand in the same contexts.

Identifiers of a known form (e-mail and IPv4 addresses, payment cards, phone
numbers) are seeds. The two words before a seed are a lexical pattern. Patterns
and the tokens they precede form a graph on which confidence passes back and
forth: a pattern is as good as the tokens it precedes, and a token as good as
its patterns. Good patterns then reveal identifiers of unknown form, and the
other places where these occur give the next round of patterns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.shingles import mix, text_id, word_hashes
from memberlens.sources.workspace import store

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The next group of digits in a number of unknown form, and how many digits the number may have.
GROUPS = {
    2: (re.compile(r"[ -]?[0-9]++(?![^\W_])"), 19),
    3: (re.compile(r"(?: *- *| +|\.)?(?:\([0-9]++\)|[0-9]++(?![^\W_]))"), 15),
}
#: Bits of the filter that tells tasks which patterns to look for: 2 MB at any corpus size.
FILTER_BITS = 1 << 24
#: Different seeds a pattern needs, and the confidence from which it is believed.
LEAST_SEEDS = 4
CONFIDENCE = 0.7
ROUNDS = 3
#: How often discovered identifiers may reveal further patterns.
BOOTSTRAPS = 3
SPACES = frozenset(" \t\n\v\f\r")
#: From a character that only identifiers hold to the end of its word.
TELLING = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
EDGES = "\"'()[]{}<>,;:.!?"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each well-formed identifier, in code points; kinds do not exclude each other."""
    found = [(0, *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """Pattern before each word from the third on."""
    return mix(mix(hashes[:-2]) + hashes[1:-1]).view(np.int64)


def _context_before(text: str, start: int) -> int | None:
    """Pattern before a span that begins a word, if two words precede it, however far back they begin."""
    if not start or text[start - 1] not in SPACES:
        return None
    reach = 200
    while True:
        reach *= 2
        starts, hashes = word_hashes(text[max(0, start - reach) : start].encode("utf-8", "replace") + b"x")
        if len(hashes) >= 3 and (reach >= start or starts[-3] > 0):
            return int(_contexts(hashes[-3:])[0])
        if reach >= start:
            return None


def seed_spans(documents: DataFrame) -> DataFrame:
    """Per document, its ``spans`` (kind, start, end) and its ``seeds`` (kind, value, context)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, seeds = [], []
            for text in batch["text"]:
                text = text or ""
                found = known_spans(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                placed = ((k, text[a:b], _context_before(text, a)) for k, a, b in found)
                seeds.append([{"kind": k, "value": v, "context": c} for k, v, c in placed if c is not None])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "spans": spans, "seeds": seeds})

    schema = "doc_id long, text_id binary, spans array<struct<kind:int,start:int,end:int>>, seeds array<struct<kind:int,value:string,context:long>>"
    return documents.select("doc_id", text_id(), "text").mapInPandas(scan, schema)


def _patterns(seeds: DataFrame) -> DataFrame:
    """Contexts that precede enough different seeds, nearly all of one kind."""
    by_kind = seeds.distinct().groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n"))
    best = by_kind.groupBy("context").agg(F.max(F.struct("n", "kind")).alias("best"), F.sum("n").alias("all"))
    return best.where((F.col("best.n") >= LEAST_SEEDS) & (F.col("best.n") >= 0.9 * F.col("all"))).select("context", "best.kind")


def _number_end(text: str, start: int, kind: int) -> int:
    """Where a card or phone number that may be written in several groups of digits ends; ``start`` if none is there."""
    group, most = GROUPS[kind]
    end, at, digits = start, start + (kind == 3 and text.startswith("+", start)), 0
    while (found := group.match(text, at)) and (digits := digits + len(_digits(found[0]))) <= most:
        end = at = found.end()
    return end


def following_spans(text: str, start: int, word: str, known: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what would be an identifier of each kind where ``word`` starts.

    That is the well-formed identifier that starts there (``known`` maps kind
    and start to the end), else a number with all its groups of digits, else
    the word without punctuation around it.
    """
    inner = start + len(word) - len(word.lstrip(EDGES))
    end = inner + len(word.strip(EDGES))
    found = []
    for kind in range(len(KINDS)):
        span = next(((at, known[kind, at]) for at in (start, inner) if (kind, at) in known), None)
        if span is None and kind in GROUPS:
            span = next(((at, stop) for at in (start, inner) if (stop := _number_end(text, at, kind)) >= end), None)
        found.append((kind, *(span or (inner, end))))
    return found


def _filter(rows: DataFrame, value: Column) -> Broadcast:
    """Which remainders by ``FILTER_BITS`` a column has, for tasks to skip what cannot match."""
    slot = F.pmod(value, F.lit(FILTER_BITS))
    bits = rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    return rows.sparkSession.sparkContext.broadcast({row.bucket: bytes(row.bits) for row in bits.collect()})  # FILTER_BITS at most


def _flags(shared: dict[int, bytes]) -> np.ndarray:
    wanted = np.zeros(FILTER_BITS + (1 << 15), dtype=bool)
    for bucket, data in shared.items():
        flags = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
        first = (bucket - 1) * len(flags)
        # A bucket holds positions 1 to 32768 after the one before it; position 0 belongs to the first.
        wanted[first + 1 : first + 1 + len(flags)] = flags[: len(wanted) - first - 1]
    return wanted


def _telling_words(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each word that holds a digit or ``@``."""
    done = 0
    for found in TELLING.finditer(text):
        start = found.start()
        while start > done and text[start - 1] not in SPACES:
            start -= 1
        done = found.end()
        yield start, text[start:done]


def _mentions(documents: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Patterns before all places of the ``identifiers`` (kind, value), as further seeds."""
    shared = _filter(identifiers, F.crc32("value"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = _flags(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = {(k, a): b for k, a, b in known_spans(text or "")}
                for start, word in _telling_words(text or ""):
                    for kind, a, b in following_spans(text, start, word, known):
                        slot = zlib.crc32(text[a:b].encode("utf-8", "replace")) % FILTER_BITS
                        if (wanted[slot] or wanted[slot + 1]) and (context := _context_before(text, start)) is not None:
                            rows.append((kind, text[a:b], context))
            yield pd.DataFrame(rows, columns=["kind", "value", "context"])

    found = documents.select("text").mapInPandas(scan, "kind int, value string, context long")
    return found.distinct().join(identifiers, ["kind", "value"]).select("kind", "value", "context")


def _followers(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """What stands after each of the patterns, read as each kind, with its place."""
    shared = _filter(patterns, F.col("context"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = _flags(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_id"], batch["text"], strict=True):
                data = (text or "").encode("utf-8", "replace") if shared.value else b""
                starts, hashes = word_hashes(data)
                if len(hashes) < 3:
                    continue
                contexts, known = _contexts(hashes), None
                for at in np.flatnonzero(wanted[contexts % FILTER_BITS] | wanted[contexts % FILTER_BITS + 1]):
                    word = re.match(rb"[^\x20\x09-\x0D]+", data[starts[at + 2] :])[0].decode("utf-8", "replace")
                    start = len(data[: starts[at + 2]].decode("utf-8", "replace"))
                    known = {(k, a): b for k, a, b in known_spans(text)} if known is None else known
                    spans = following_spans(text, start, word, known)
                    rows += [(doc_id, text_hash, int(contexts[at]), k, text[a:b], a, b) for k, a, b in spans]
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, text_id binary, context long, kind int, value string, start int, end int"
    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select("doc_id", text_id(), "text").mapInPandas(scan, schema)


def _believed(followers: DataFrame, seeds: DataFrame) -> DataFrame:
    """Patterns' confidence after passing it between patterns and the words they precede."""
    edges = store(followers.select("context", "kind", "value").distinct(), "edges")
    known = seeds.select("kind", "value").distinct().withColumn("known", F.lit(1.0))
    values = edges.select("kind", "value").distinct().join(known, ["kind", "value"], "left")
    values = values.select("kind", "value", F.coalesce("known", F.lit(0.0)).alias("score"))
    for turn in range(ROUNDS):
        scored = edges.join(values, ["kind", "value"]).groupBy("context", "kind")
        patterns = scored.agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence"))
        if turn < ROUNDS - 1:
            reached = edges.join(patterns, ["context", "kind"]).groupBy("kind", "value")
            missed = F.exp(F.sum(F.log(1 - F.col("confidence"))))
            values = reached.agg((1 - missed).alias("found")).join(known, ["kind", "value"], "left")
            # A word without a digit or @ is no identifier, however often it follows a pattern.
            possible = F.when(F.col("value").rlike("[0-9@]"), F.col("found")).otherwise(0.0)
            values = store(values.select("kind", "value", F.coalesce("known", possible).alias("score")), "values")
    return patterns.where(F.col("confidence") >= CONFIDENCE)


def _discover(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """Identifiers that follow believed patterns, with their places.

    Those found take part in the next round as seeds, wherever they occur,
    until a round finds nothing new or ``BOOTSTRAPS`` rounds are over.
    """
    found, tried = None, None
    for turn in range(BOOTSTRAPS):
        patterns = _patterns(seeds)
        patterns = store(patterns.join(tried, ["context", "kind"], "left_anti") if tried else patterns, "patterns")
        followers = store(_followers(documents, patterns).join(patterns, ["context", "kind"]), "followers")
        believed = _believed(followers, seeds).select("context", "kind")
        new = store(followers.where("value rlike '[0-9@]'").join(believed, ["context", "kind"]), "discovered")
        found, tried = found.union(new) if found else new, tried.union(patterns) if tried else patterns
        unknown = new.select("kind", "value").distinct().join(seeds, ["kind", "value"], "left_anti")
        if turn == BOOTSTRAPS - 1 or unknown.isEmpty():
            break
        seeds = seeds.union(store(_mentions(documents, unknown), "mentions"))
    return found


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_id``, ``base`` (well-formed identifiers) and ``spans`` (those and discovered ones).

    The last two are arrays of (kind, start, end), sorted; ``kind`` indexes ``KINDS`` and
    positions are code points. A discovered span holds a digit or ``@``, follows
    a believed pattern and overlaps no well-formed identifier. A NULL or empty
    text has none. ``documents`` is read twice, and twice more for each further round of discovery.
    """
    scanned = store(seed_spans(documents), "identifiers")
    seeds = scanned.select(F.explode("seeds").alias("seed")).select("seed.*")
    new = _discover(documents, seeds.select("kind", "value", "context"))
    new = new.groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).agg(F.collect_set(F.struct("kind", "start", "end")).alias("new"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text"))
    joined = scanned.select("doc_id", "text_id", "spans").join(new, same, "left")
    overlaps = lambda x: F.exists("spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    fresh = F.coalesce(F.filter("new", lambda x: ~overlaps(x)), F.filter("spans", lambda _: F.lit(False)))
    return joined.select("doc_id", "text_id", F.sort_array("spans").alias("base"), F.sort_array(F.concat("spans", fresh)).alias("spans"))


def span_report(documents: DataFrame) -> DataFrame:
    """Per document, counts of well-formed identifiers, a checksum of their places, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_data(documents).select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every found span replaced by its kind in angle brackets, other columns unchanged."""
    found = personal_data(documents).where("size(spans) > 0").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_id", "_text"])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, spans, strict=True):
            if text is not None and places is not None:
                parts, at = [], 0
                for place in sorted(places, key=lambda s: (s["start"], -s["end"])):
                    if place["start"] >= at:
                        parts += [text[at : place["start"]], f"<{KINDS[place['kind']].upper()}>"]
                    at = max(at, place["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text"))
    rows = documents.select(F.struct("*").alias("_row"), text_id()).join(found, same, "left")
    columns = [replace("_row.text", "_spans").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns]
    return rows.select(*columns)
