"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import array
import base64
import os
from collections.abc import Callable
from functools import cache
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Appended to each document.
END_OF_DOCUMENT = 1


def default_vocabulary() -> str:
    """Path of the rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_vocabulary(spark: SparkSession, path: str) -> Any:
    """Broadcast the rank file's lines: one vocabulary, about 1 MB at any corpus size."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@cache
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Any:
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=pattern,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens=SPECIAL_TOKENS,
    )


def _split_first(ranks: bytes, text: str) -> list[int]:
    """Ids of a text whose white space is too long for the encoding's own pattern search: split here, encoded word by word."""
    import regex

    word_ids = _encoding(ranks, r"(?s:.+)").encode_ordinary
    name, end = next(iter(SPECIAL_TOKENS.items()))
    found: list[int] = []
    for at, part in enumerate(text.split(name)):
        found += [end] * (at > 0)
        for word in regex.findall(SPLIT_PATTERN, part):
            found += word_ids(word)
    return found


def encoder(ranks: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids (little-endian unsigned 32 bits) and the end id.

    A NULL text counts as empty. The name of a special token in a text becomes
    that token.
    """
    encode = _encoding(ranks).encode

    def ids(text: str | None) -> np.ndarray:
        try:
            found = encode(text or "", allowed_special="all")
        except ValueError:  # the pattern search ran out of stack
            found = _split_first(ranks, text)
        found.append(END_OF_DOCUMENT)
        return np.frombuffer(array.array("I", found), dtype="<u4")

    return ids
