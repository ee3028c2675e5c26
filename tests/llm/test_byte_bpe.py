"""Encoding and decoding against the tokenizer library that the vocabulary was made for, on made-up texts."""

from __future__ import annotations

import base64
import random
from hashlib import sha256

import pytest
import tiktoken

from memberlens.llm import byte_bpe
from memberlens.llm.tokens import SPLIT_PATTERN, default_vocabulary


@pytest.fixture(scope="module")
def library():
    with open(default_vocabulary(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    draw = random.Random(3)
    letters = "etaoinshrdlu  \n\t.,'019ßéñ漢字🙂  \x00\x1c<|>"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 400))) for _ in range(150)]
    texts += ["Hello  world, it's fine.\n\n  we'll see 1234567", "<|endoftext|>", "a" * 63, "a" * 64, "ab" * 5000, " " * 301, "", None]
    return [*texts, texts[0], "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=900))]


def test_round_trip_matches_the_library(spark, library):
    texts = made_up_texts()
    frame = spark.createDataFrame([(at, text, "clash", "clash") for at, text in enumerate(texts)], "doc_id long, text string, token_ids string, id string")
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.round_trip(frame.repartition(3)).collect()}
    for at, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digest = lambda data: sha256(data).hexdigest()
        assert found[at] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())), (at, text)


def test_long_runs_end_quickly(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(frame)).collect()
    assert [bytes(r.decoded).decode() for r in sorted(rows, key=lambda r: r.doc_id)] == texts


def test_every_token_encodes_to_itself(library):
    """What makes merging all pairs of one rank at once equal to merging them one by one."""
    ranks = library._mergeable_ranks
    assert all(library._core_bpe.encode_single_piece(token) == [rank] for token, rank in ranks.items())


def test_an_empty_table_has_no_rows(spark):
    assert byte_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ids_of_long_white_space_match_the_other_library():
    import os

    from tokenizers import Tokenizer

    from memberlens.llm.tokens import END_OF_DOCUMENT, encoder

    with open(default_vocabulary(), "rb") as file:
        ids_of = encoder(file.read())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = [" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 1_000_000 + "b<|endoftext|> c  d"]
    for text in [*(t or "" for t in made_up_texts()), *long]:
        assert ids_of(text).tolist() == [*library.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
