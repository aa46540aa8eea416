"""Removed passages against a dictionary of every 100-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.serializers import CloudPickleSerializer

from hearth.llm import repeated_passages as rp
from hearth.llm.grouping import KeyFilter
from tests.llm.conftest import words


def by_force(texts: dict[int, str]) -> dict[int, tuple[int, int, int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            piece = raw[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    shared = [" ".join(words(rng, n)) for n in (14, 18, 30, 60, 200)]
    out = {}
    for i in range(160):
        parts = [" ".join(words(rng, rng.randint(0, 40))) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            cut = rng.randint(0, len(s) // 3)
            parts.insert(rng.randint(0, 3), s[cut:len(s) - rng.randint(0, len(s) // 3)])
        out[i * 3] = "".join(parts)
    out |= {1: "ab" * 300, 2: "ab" * 70, 4: "é" * 260, 5: None, 7: "", 8: "x" * 99, 10: "x" * 100, 11: "x" * 101, 500: out[3], 501: out[3]}
    return out


@pytest.mark.parametrize("busy", [40_000, 3])
def test_equals_every_string_compared(spark, texts, monkeypatch, busy):
    monkeypatch.setattr(rp, "CELL_SEGMENTS", busy)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = rp.remove_repeated_passages(df).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == by_force(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def test_cells_get_one_copy_of_each_segment(spark, monkeypatch):
    rng = random.Random(3)
    passage = " ".join(words(rng, 40))
    texts = {i: passage[i % 3:] + "!" * (i % 2) for i in range(300)}
    sent, in_cells = [], rp._in_cells

    def counted(parts, cells):
        sent.append(parts.count())
        return in_cells(parts, cells)

    monkeypatch.setattr(rp, "_in_cells", counted)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = rp.remove_repeated_passages(df).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == by_force(texts)
    assert 0 < sum(sent) < 100


def test_neighbouring_windows_of_busy_anchors_are_joined(spark, monkeypatch):
    monkeypatch.setattr(rp, "CELL_SEGMENTS", 1)
    passage = " ".join(words(random.Random(4), 30))
    df = spark.createDataFrame([(i, chr(97 + i) + passage + chr(97 + i)) for i in range(26)], "doc_id long, text string")
    assert 25 <= rp.repeated_spans(df).count() <= 26 * 4


def test_block_borders(monkeypatch, spark, texts):
    monkeypatch.setattr(rp, "BLOCK", 64)
    some = dict(list(texts.items())[:12])
    for i, text in some.items():
        data = rp.np.frombuffer((text or "").encode(), rp.np.uint8)
        _, start, windows, _, _ = rp.segments(data, rp.np.array([0, len(data)]))
        covered = sorted(w for s, n in zip(start, windows) for w in range(s, s + n))
        assert covered == list(range(max(0, len(data) - 99))), i


def test_odd_rows(odd_docs, no_docs):
    rows = rp.remove_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.n_removed == 0 for r in rows)
    assert rp.remove_repeated_passages(no_docs).count() == 0


def test_spans_of_a_document_are_merged(spark):
    rows = [(1, [(40, 50), (0, 10), (10, 12), (2, 5)]), (2, [(5, 9)]), (3, [(0, 100), (20, 30), (99, 120), (121, 130)])]
    df = spark.createDataFrame(rows, "doc_id long, spans array<struct<start: long, stop: long>>").coalesce(1)
    merged = {r.doc_id: [tuple(s) for s in r.spans] for r in df.mapInArrow(rp._merged, df.schema).collect()}
    assert merged == {1: [(0, 12), (40, 50)], 2: [(5, 9)], 3: [(0, 120), (121, 130)]}


def test_filters_are_not_part_of_the_functions_sent_to_tasks(spark):
    keep = KeyFilter(spark.range(0, 1000, 10).toDF("key"))
    assert len(CloudPickleSerializer().dumps(keep)) < 10_000
    assert keep(np.arange(0, 1000, 10)).all() and keep(np.arange(1000)).sum() < 110
