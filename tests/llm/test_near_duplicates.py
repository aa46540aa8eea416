"""Weighted MinHash groups against all pairs compared directly."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from hearth.llm import near_duplicates as nd
from tests.llm.conftest import words


def bag(text: str) -> Counter:
    w = text.lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) or Counter([tuple(w)])


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / sum((a | b).values())


def groups_by_force(texts: dict[int, str]) -> dict[int, int]:
    bags = {i: bag(t) for i, t in texts.items() if t.split()}
    root = {i: i for i in texts}
    ids = sorted(bags)
    for i in ids:
        for j in ids:
            if i < j and root[i] != root[j] and similarity(bags[i], bags[j]) >= nd.SIMILARITY:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for family in range(12):
        text = words(rng, rng.choice([8, 60, 200]))
        for _ in range(rng.randint(1, 12)):  # each copy edits the one before, so a group can be a chain
            texts[len(texts)] = " ".join(text)
            text = [w if rng.random() > 0.015 else "new" for w in text]
    texts[900], texts[901] = "a b c d e " * 40, "a b c d e " * 20  # same phrases, other weights
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(df).collect()}
    assert found == groups_by_force(texts)
    assert {r.doc_id for r in nd.drop_near_duplicates(df).collect()} == set(found.values())


def test_large_group_is_split_into_cells(spark, monkeypatch):
    rng = random.Random(4)
    base = words(rng, 80)
    texts = {i: " ".join(base[:i % 70] + [f"x{i}"] + base[i % 70:]) for i in range(90)}
    monkeypatch.setattr(nd, "comparison_cells", lambda m: __import__("hearth.llm.grouping", fromlist=["x"]).comparison_cells(m, 7))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.group_id for r in nd.near_duplicate_groups(df).collect()} == {0}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 400, dtype=np.uint64)
    a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    signs = nd.bag_minhash(np.concatenate([keys, keys]), np.repeat([0, 1], 400), np.concatenate([a, b]), 2, size=4000)
    truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signs[0] == signs[1]).mean() - truth) < 0.04


def test_odd_rows(odd_docs, no_docs):
    rows = nd.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.group_id == r.doc_id for r in rows)
    kept = nd.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert nd.near_duplicate_groups(no_docs).count() == 0
