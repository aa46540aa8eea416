"""Benchmark passages: whole, reordered, partial and absent."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from hearth.llm.decontamination import Runs, drop_leaks, find_leaks, tile
from hearth.llm.text_arrays import mix
from tests.llm.conftest import words


def test_leaks_are_found_and_clean_rows_left(spark, monkeypatch):
    rng = random.Random(6)
    items = {i: words(rng, 24) for i in range(30)}
    text = lambda w: " ".join(words(rng, 50) + w + words(rng, 50))
    x = items[3]
    docs = {1: text(x), 2: text([w.upper() + "," for w in x]), 3: text(x[12:] + words(rng, 9) + x[:12]), 4: text(x[:12]),
            5: text([]), 6: text(items[7] + items[8]), 7: text(x[:5] * 6), 8: None, 9: ""}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(df, bench).collect()}
    assert set(found) == {(1, 3), (2, 3), (3, 3), (6, 7), (6, 8)}
    assert found[3, 3].n_tiles == 2 and found[3, 3].coverage == 1
    assert {r.doc_id for r in drop_leaks(df, bench).collect()} == {4, 5, 7, 8, 9}
    monkeypatch.setattr("hearth.llm.decontamination.ITEMS_BYTES", 900)  # several passes find the same
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()} == set(found)


def by_force(item: list[int], doc: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling by comparing every pair of positions for every length."""
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []
    for n in range(min(len(item), len(doc)), least - 1, -1):
        for j in range(len(doc) - n + 1):
            for i in range(len(item) - n + 1):
                if item[i:i + n] == doc[j:j + n] and all(free_item[i:i + n]) and all(free_doc[j:j + n]):
                    free_item[i:i + n] = free_doc[j:j + n] = [False] * n
                    tiles.append((i, j, n))
    return tiles


@pytest.mark.parametrize("different", [1, 2, 3, 6])
def test_tiles_equal_every_pair_compared(different):
    rng = random.Random(different)
    for _ in range(60):
        item, doc = ([rng.randrange(different) for _ in range(rng.randint(3, 24))] for _ in range(2))
        doc += item[len(item) // 2:] + item[:len(item) // 2]
        runs = [Runs(mix(np.array(x, np.uint64) + np.uint64(9))) for x in (item, doc)]
        assert tile(*runs, np.arange(len(doc)), 3) == by_force(item, doc, 3)


def test_a_long_text_of_one_word_takes_seconds(spark):
    df = spark.createDataFrame([(1, "again " * 300_000), (2, "on and on " * 100_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "again " * 200), (2, "on and " * 50)], "item_id long, text string")
    began = time.monotonic()
    assert [tuple(r) for r in find_leaks(df, bench).collect()] == [(1, 1, 1.0, 1)]
    assert time.monotonic() - began < 30


def test_short_items_are_leaked_by_whole_documents_only(spark):
    df = spark.createDataFrame([(1, "Too short!"), (2, "this is too short"), (3, "too"), (4, "it is too short to tell")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "too short")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(df, bench).collect()] == [(1, 1, 1.0, 1)]


def test_odd_rows(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(None, "1 2 3 4 5 6"), (1, "")], "item_id long, text string")
    assert find_leaks(odd_docs, bench).count() == 0
    assert drop_leaks(odd_docs, bench).count() == odd_docs.count()
    assert find_leaks(no_docs, bench).count() == 0
    assert find_leaks(odd_docs, bench.limit(0)).count() == 0
