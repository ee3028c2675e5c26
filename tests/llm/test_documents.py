"""Sharding, packing, mixing, near-duplicates, training order and search against brute force, on made-up documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from memberlens.llm import mixing, near_dedup, packing, personal_data, sharding, text_search, training_order
from memberlens.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder
from memberlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, size string, _bucket string, copies string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near-copies, NULL, empty, blank and one very long word."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    out = {n: " ".join(draw.choices(words, k=draw.randint(1, 120))) for n in range(80)}
    for n in range(80, 110):
        base = out[7 if n % 2 else 11].split()
        base[draw.randrange(len(base))] = f"new{n}"
        out[n] = " ".join(base).upper()
    out |= {200: None, 201: "", 202: " \t\n", 203: "x" * 50_000, 204: out[3], 205: "One", 206: "one", 207: "ß Ä 漢字"}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(n, text, [None, "a", "b", "é"][n % 4], "clash", "clash", "clash") for n, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_jump_hash_moves_rows_only_to_a_new_shard():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 42):
        after = sharding.jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_document_shards(documents, texts):
    rows = sharding.document_shards(documents, 7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        n: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for n, t in texts.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows)


def test_packing_places_every_token_once(documents, texts):
    rows = packing.pack_documents(documents, capacity=256).collect()
    with open(default_vocabulary(), "rb") as file:
        ids_of = encoder(file.read())
    for n, text in texts.items():
        ids, at = ids_of(text), 0
        for r in sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and ids[-1] == END_OF_DOCUMENT
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) > 0.95 * 256 * len(sequences)


def test_joined_sequences_hold_all_tokens(documents, texts):
    with open(default_vocabulary(), "rb") as file:
        ids_of = encoder(file.read())
    found = {n: np.zeros(len(ids_of(text)), np.uint32) for n, text in texts.items()}
    for row in packing.join_pieces(packing.pack_documents(documents, capacity=256), capacity=256).collect():
        tokens = np.frombuffer(row.tokens, "<u4")
        assert len(tokens) == 256
        for p in row.pieces:
            found[p.doc_id][p.start : p.start + p.length] = tokens[p.offset : p.offset + p.length]
        assert (tokens[sum(p.length for p in row.pieces) :] == END_OF_DOCUMENT).all()
    assert all((found[n] == ids_of(text)).all() for n, text in texts.items())


def test_tokens_are_moved_in_as_few_bits_as_they_need(documents, spark):
    assert all(len(r.tokens) == 2 * r.length for r in packing.pack_documents(documents, capacity=256).collect())
    ids = [np.array([7, 65_535, 0], "<u2"), np.array([70_000, 2], "<u4")]
    rows = [(9, start, len(x), 0, start, x.tobytes()) for start, x in zip((0, 3), ids, strict=True)]
    packed = spark.createDataFrame(rows, "doc_id long, start long, length long, sequence_id long, offset long, tokens binary")
    joined = packing.join_pieces(packed, capacity=6).first()
    assert np.frombuffer(joined.tokens, "<u4").tolist() == [7, 65_535, 0, 70_000, 2, END_OF_DOCUMENT]


def test_sequences_move_only_once_on_their_way_to_shards(documents, monkeypatch):
    stored, store = {}, training_order.store
    monkeypatch.setattr(training_order, "store", lambda frame, stem, **how: stored.setdefault(stem, frame) and store(frame, stem, **how))
    training_order.training_shards(documents, length=64)
    assert "strategy=broadcast" in stored["shards"]._jdf.queryExecution().optimizedPlan().toString()


def test_mixing_meets_targets(documents, texts, spark):
    rows = mixing.mix_report(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {n: len((t or "").encode().split()) for n, t in texts.items()}
    total = sum(r["size"] for r in rows)
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append(r)
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert abs(sum(g[0].target for g in sources.values()) - 1.5 * total) < 1e-6
    for group in sources.values():
        assert sum(r["size"] for r in group) == group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.02 * group[0].target
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mix_report(documents.limit(0)).count() == 0


def _linked_groups(texts, words, percent):
    sets = {}
    for n, text in texts.items():
        parts = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        size = min(words, len(parts))
        sets[n] = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
    group = {n: n for n in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {n: (len(sets[n]), group[n], group[n] == n) for n in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_a_full_comparison(documents, texts, words):
    rows = near_dedup.near_duplicates(documents, words=words).collect()
    expected = _linked_groups(texts, words, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected
    if words == 5:
        twice = near_dedup.keep_one_of_each(documents.union(documents))
        assert sorted(r.doc_id for r in twice.collect()) == sorted(n for n, found in expected.items() if found[2])


def test_near_duplicates_bring_texts_together_once(documents, monkeypatch):
    stored, store = [], near_dedup.store
    monkeypatch.setattr(near_dedup, "store", lambda frame, stem, **how: stored.append(stem) or store(frame, stem, **how))
    near_dedup.near_duplicates(documents)
    assert stored.count("sets") == 1


def test_search_reads_shards_one_at_a_time(documents, monkeypatch):
    rows, store = {}, text_search.store
    monkeypatch.setattr(text_search, "store", lambda frame, stem, **how: rows.update({stem: how["python_rows"]}) or store(frame, stem, **how))
    text_search.search(documents, documents.where("doc_id = 3"), k=2, shard_documents=30)
    assert rows == {"text-index": text_search.TEXTS, "queries": text_search.TERMS, "found": 1}


def test_sketches_meet_in_the_first_band_key_they_share():
    draw = np.random.default_rng(4)
    one = near_dedup.sketch(np.unique(draw.integers(2**63, size=900).astype(np.uint64)))
    other = one.copy()
    other[: 3 * near_dedup.BAND] += 1
    keys = near_dedup.band_keys(np.stack([one, other]))
    shared = np.flatnonzero(keys[0] == keys[1])
    assert shared.tolist() == list(range(3, near_dedup.BANDS))
    assert [at for at in shared if near_dedup.met_first(keys[:1], keys[1:], keys[0, at])[0]] == [3]


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made-up letters: any two share 140 of 180 shingles, those of a pair 143 of 177.
    draw = np.random.default_rng(8)
    template = [f"t{n}" for n in range(144)]
    tails = [[f"x{n}" for n in draw.integers(10**12, size=20)] for _ in range(2500)]
    for n in range(0, 100, 2):
        tails[n + 1][:3] = tails[n][:3]
    rows = [(n, " ".join(template + tail)) for n, tail in enumerate(tails)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n - n % 2 if n < 100 else n for n in range(2500)}


def test_rows_without_an_id_of_their_own(spark):
    # Made-up texts and addresses: one doc_id for two texts, and rows without any.
    one, two, three = (" ".join(f"{x}{n}" for n in range(30)) for x in "abc")
    rows = [(1, one), (1, f"{two} a@mail.example"), (None, f"{three} b@mail.example"), (None, f"{three} b@mail.example"), (None, one), (None, None), (None, None)]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, one), (1, f"{two} <EMAIL>"), (None, f"{three} <EMAIL>"), (None, None), (None, None)]
    assert Counter(map(tuple, personal_data.redact(kept).collect())) == Counter(expected)


def test_hashes_shared_by_sets():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(30_000, size=n).astype(np.uint64)) for n in (1, 50, 20_000, 25_000, 3)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:3]]
    assert near_dedup.overlaps(sets[:3], sets).tolist() == expected


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    edges = spark.createDataFrame([*chain, *((5, n) for n in range(10, 40)), (7, 7), (39, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {found[n] for n in range(100, 161)} == {100} and {found[n] for n in (3, 5, *range(10, 40))} == {3}


def test_permutation_and_training_shards(documents, texts):
    for count in (1, 2, 3, 64, 65, 1000):
        assert sorted(training_order.permute(np.arange(count), count, 9)) == list(range(count))
    shards = training_order.training_shards(documents, length=64, shard_sequences=16).cache()
    sizes = [r.sequences for r in shards.orderBy("shard").collect()]
    assert set(sizes[:-1]) == {16} and 0 < sizes[-1] <= 16
    everything = list(training_order.read_from(shards, 0, 64))
    resumed = list(training_order.read_from(shards, 21, 64))
    assert len(everything) == sum(sizes) and np.array_equal(np.stack(everything[21:]), np.stack(resumed))
    with open(default_vocabulary(), "rb") as file:
        ids_of = encoder(file.read())
    found, wanted = Counter(np.concatenate(everything).tolist()), Counter(int(i) for t in texts.values() for i in ids_of(t))
    found[END_OF_DOCUMENT] = wanted[END_OF_DOCUMENT]  # the last sequence of each split is filled up with it
    assert found == wanted


def test_search_equals_scoring_every_document(documents, texts):
    found = text_search.search(documents, documents.where("doc_id % 20 = 0"), k=5, shard_documents=30).collect()
    bags = {n: Counter((t or "").lower().encode().split()) for n, t in texts.items()}
    mean = sum(map(Counter.total, bags.values())) / len(bags)
    df = Counter(word for bag in bags.values() for word in bag)
    for query in (n for n in texts if n % 20 == 0):
        scores = {}
        for n, bag in bags.items():
            norm = 1.2 * (0.25 + 0.75 * bag.total() / mean)
            idf = lambda w: np.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5))
            scores[n] = round(sum(idf(w) * bag[w] * 2.2 / (bag[w] + norm) for w in bags[query] if w in bag), 6)
        best = sorted((n for n in scores if scores[n]), key=lambda n: (-scores[n], n))[:5]
        rows = sorted((r.rank, r.doc_id, round(r.score, 6)) for r in found if r.query_id == query)
        assert rows == [(at + 1, n, scores[n]) for at, n in enumerate(best)]


def test_search_moves_each_query_once_however_many_shards(documents):
    found = text_search.search(documents, documents, k=3, shard_documents=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "Window" not in plan
    assert found.groupBy("query_id").count().agg({"count": "max"}).first()[0] == 3


def test_pipeline_on_odd_tables(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_groups_are_whole_however_rows_arrive(size):
    rows = pd.DataFrame({"key": np.repeat([3, 5, 7, 9], [5, 12, 1, 3]), "at": range(21)})
    parts = (rows.iloc[at : at + size] for at in range(0, 21, size))
    groups = [part.iloc[a:b] for part, starts in near_dedup._whole_groups(parts, ["key"]) for a, b in zip(starts, [*starts[1:], len(part)], strict=True)]
    assert [len(group) for group in groups] == [5, 12, 1, 3]
    assert pd.concat(groups)["at"].tolist() == list(range(21))
