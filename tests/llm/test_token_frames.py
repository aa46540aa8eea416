"""Token files: exact round trips, random access and damaged frames."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from hearth.llm import token_frames as tf


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(vocabulary):
    coder = tf.Encoder(vocabulary)
    rng = random.Random(2)
    signs = list("ab1'_ \n\t .sétl½ ́​中\U0001F600\x1c\x85") + ["don't", "'ll", "  "]
    texts = ["", "<|endoftext|> x", "a <|endoftext|> b", "a  <|endoftext|><|endoftext|>", "<|endoftext|", "|>", "\n\nx  y\t z "] + ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20_000)]
    whole = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert len(whole[2].ids) == 4
    assert [x.tolist() for x in coder.encode(texts)] == [x.ids for x in whole]


def test_file_round_trip_and_checksums():
    rng = np.random.default_rng(0)
    docs = [(i, rng.integers(0, 50_000, n).astype("<u2")) for i, n in enumerate([3, 0, 700, 1, 5000, 12])]
    out = io.BytesIO()
    assert tf.write_file(out, ((i, d.tobytes()) for i, d in docs), 2, frame_ids=256) == (6, sum(len(d) for _, d in docs))
    reader = tf.FrameReader(pa.BufferReader(out.getvalue()))
    for k in (4, 0, 5, 2, 1, 3):
        assert (reader.document(k) == docs[k][1]).all()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert plain == b"".join(d.tobytes() for _, d in docs)
    broken = bytearray(out.getvalue())
    table = len(broken) - 9 - 12 * len(reader.frames)
    broken[table + 8] ^= 1
    with pytest.raises(ValueError):
        tf.FrameReader(pa.BufferReader(bytes(broken))).document(0)


def test_corpus_round_trip(spark, odd_docs, no_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    folder = tf.new_token_folder(spark)
    rows = tf.read_tokens(tf.write_tokens(odd_docs, folder, vocabulary, 2)).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert tf.read_tokens(tf.write_tokens(no_docs, tf.new_token_folder(spark), vocabulary, 2)).count() == 0


def test_later_tasks_know_the_pieces_of_earlier_ones(vocabulary, monkeypatch):
    texts = ["some words, and some more words", "more words 12 12"]
    first = tf.shared_encoder(vocabulary)
    coded = [x.tolist() for x in first.encode(texts)]
    known = len(first.keys)
    again = tf.shared_encoder(vocabulary)
    monkeypatch.setattr(again, "_learn", None)
    assert [x.tolist() for x in again.encode(texts[::-1])] == coded[::-1] and len(again.keys) == known
    monkeypatch.undo()
    monkeypatch.setattr(tf, "CACHE_PIECES", 2)
    assert [x.tolist() for x in again.encode(texts)] == coded and len(again.keys) <= known
