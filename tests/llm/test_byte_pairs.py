"""Byte-pair coding against the tiktoken library."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from hearth.llm.byte_pairs import BytePairs, PerfectHash, decode_ids, encode_texts
from tests.llm.conftest import words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def coded(coder, texts):
    ids, at = coder.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])]


def test_equals_the_library(ranks_file, library):
    rng, coder = random.Random(6), BytePairs(ranks_file)
    signs = ["'", "'s", "'ll", "'re", "'lla", "''t", " '", " ", "  ", "\n", "\t ", " ", " ", "a", "s", "Été", "中文", "١٢", "3", "-", "!?", "\U0001F600",
             "é", "‍", "\x1c", "\x85", "<|endoftext|>", "don't", "we'd", "re", "　"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(20_000)]
    texts += [" ".join(words(rng, 300)), "", "'", "'s", "x" * 30_000, " " * 5_000 + "x", "ab" * 9_000, " ".join(words(rng, 2)) + " \n "]
    for part in (texts, texts[::-1]):
        assert coded(coder, part) == [library.encode_ordinary(t) for t in part]


def test_every_character(ranks_file, library):
    texts = [f"a{chr(c)} {chr(c)}1" for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    found = coded(BytePairs(ranks_file), texts)
    differing = [t for t, ids in zip(texts, found) if ids != library.encode_ordinary(t)]
    assert not differing


@pytest.mark.parametrize("n", [1, 2, 7, 5_000])
def test_perfect_hash_has_no_gaps(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(n))


def test_round_trip_of_tables(spark, odd_docs, no_docs, ranks_file, library):
    docs = odd_docs.selectExpr("*", "1 as ids", "2 as id", "3 as decoded")
    rows = decode_ids(encode_texts(docs, ranks_file), ranks_file).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(texts)
    assert sorted(r.ids for r in rows) == sorted(library.encode_ordinary(t) for t in texts)
    assert decode_ids(encode_texts(no_docs, ranks_file), ranks_file).count() == 0
