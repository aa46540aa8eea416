"""Source shares, repeat limits and reruns of the mix."""

from __future__ import annotations

import random

import pytest

from hearth.llm.source_mix import mix_counts, mix_documents, queue_ends


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sizes = {"a": 900, "b": 300, "c": 20, None: 500}
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)


def test_words_taken_match_targets(docs):
    rows = [(r.source, r.mix) for r in mix_counts(docs, queue_ends(docs, (5, 2, 1))).collect()]
    assert len(rows) == docs.count()
    total = sum(m.size for _, m in rows)
    for source in ("a", "b", "c", None):
        own = [m for s, m in rows if s == source]
        size, taken = sum(m.size for m in own), sum(m.size * m.copies for m in own)
        assert own[0].source_size == size and own[0].target <= 3 * size + 1e-6
        assert abs(taken - own[0].target) <= 60
        assert max(m.copies for m in own) - min(m.copies for m in own) <= 1
    assert abs(sum(m.size * m.copies for _, m in rows) - total) <= 60
    by_source = {s: m for s, m in rows}
    assert by_source["c"].target == 3 * by_source["c"].source_size  # a small source stops at its cap
    assert by_source["a"].target / by_source["b"].target == pytest.approx(5 / 2)


def test_reruns_agree(docs):
    runs = [sorted((r.doc_id, r.mix.copies) for r in mix_counts(d, queue_ends(d, (5, 2, 1))).collect()) for d in (docs, docs.repartition(3))]
    assert runs[0] == runs[1]


def test_mixed_rows_keep_their_columns(odd_docs, no_docs):
    mixed = mix_documents(odd_docs, (5, 2, 1))
    assert mixed.columns == odd_docs.columns
    assert all((r.text or "").strip() for r in mixed.collect())
    assert mix_documents(no_docs, (5, 2, 1)).count() == 0


def test_a_column_named_like_the_result_is_kept(spark):
    docs = spark.createDataFrame([(i, "two words", "a", f"own {i}") for i in range(20)], "doc_id long, text string, source string, mix string")
    mixed = mix_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and {(r.doc_id, r.mix) for r in mixed.collect()} == {(i, f"own {i}") for i in range(20)}
