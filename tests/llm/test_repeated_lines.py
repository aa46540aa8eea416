"""Line groups on made-up lines, and the plan's operators."""

from __future__ import annotations

import random

import pytest

from hearth.llm import repeated_lines
from hearth.llm.repeated_lines import (
    bucket_members,
    document_lines,
    group_lines,
    hub_pairs,
    line_sketches,
    pairs_apart,
)
from tests.llm.conftest import words


def test_repeated_and_edited_lines(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(words(rng, 60)) for _ in range(3))
    docs = {1: f"{a}\n\n{b}", 2: f"{b.upper()}  \n{a}", 3: f"{c}\n{c}", 4: a[:-1] + "!"}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    rows = {(r.doc_id, r.line_no): r for r in group_lines(df).collect()}
    assert set(rows) == {(1, 0), (1, 2), (2, 0), (2, 1), (3, 0), (3, 1), (4, 0)}
    assert {k for k, r in rows.items() if r.kept} == {(1, 0), (1, 2), (3, 0)}
    assert rows[1, 0].group_id == rows[2, 1].group_id == rows[4, 0].group_id


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_replaced_words_are_found(spark):
    rng = random.Random(1)
    docs, pairs = [], []
    for size in (5, 10, 20, 40, 60):
        for k in range(40):
            line = words(rng, size)
            edited = list(line)
            for at in rng.sample(range(size), 1 if k % 2 else max(1, size // 6)):
                edited[at] = words(rng, 1)[0]
            a, b = " ".join(line), " ".join(edited)
            if edit_distance(a, b) <= max(len(a), len(b)) * 0.2:
                pairs.append((size, len(docs), len(docs) + 1))
            docs += [(len(docs), a), (len(docs) + 1, b)]
    group = {r.doc_id: r.group_id for r in group_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for size in (5, 10, 20, 40, 60):
        found = [group[a] == group[b] for n, a, b in pairs if n == size]
        assert len(found) >= 15 and sum(found) >= 0.9 * len(found), size
    alike = {(a, b) for _, a, b in pairs}
    assert all(group[a] != group[a + 1] for a in range(0, len(docs), 2) if (a, a + 1) not in alike)


def test_short_lines_with_a_typing_error_are_found(spark):
    pairs = [("ok", "ok"), ("sitemap", "sitemop"), ("log in", "log-in"), ("read more here", "read mor here"), ("privacy policy", "privacy pollicy"),
             ("all rights reserved", "all rigths reserved"), ("share this", "shxre this")]
    docs = [(2 * i + k, line) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    rows = group_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    group = {r.doc_id: r.group_id for r in rows}
    assert all(group[2 * i] == group[2 * i + 1] for i in range(len(pairs))) and len(set(group.values())) == len(pairs)


@pytest.mark.parametrize("common", [64, 5])
def test_every_pair_of_a_bucket_is_met(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_lines, "COMMON", common)
    rng = random.Random(2)
    base = words(rng, 30)
    texts = [" ".join(base[:k] + words(rng, 1) + base[k + 1:]) for k in range(30)] + [" ".join(words(rng, 30)) for _ in range(10)]
    sketches = line_sketches(document_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).checkpoint()
    rows = {r.key: set(r.sketch) for r in sketches.collect()}
    alike = {(x, y) for x in rows for y in rows if x < y and rows[x] & rows[y]}
    members = bucket_members(sketches).checkpoint()
    hubs = {(r.a, r.b) for r in hub_pairs(members).collect()}
    apart = {(r.a, r.b) for r in pairs_apart(members, spark.createDataFrame([], "id long, component long")).collect()}
    assert len(alike) > 400 and hubs < alike and hubs | apart == alike
    joined = spark.createDataFrame([(k, min(min(p) for p in alike)) for k in {k for p in alike for k in p}], "id long, component long")
    assert pairs_apart(members, joined).count() == 0


def test_lines_that_share_only_a_common_run_are_found(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "COMMON", 3)
    # Made-up typing errors in the first and the last of five words leave one run of three words.
    docs = [(i, f"polish{c}d quality wooden garden chair{c}") for i, c in enumerate("abcdefgh")]
    rows = group_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == 8 and len({r.group_id for r in rows}) == 1


def test_unlike_lines_do_not_meet_by_a_run_of_short_words(spark):
    rng = random.Random(4)
    # Made-up lines that share nothing but runs of short words.
    long = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(9)) for _ in range(400)]
    docs = [(i, " ".join(["of the in a to is"] + long[10 * i:10 * i + 10])) for i in range(40)]
    sketches = line_sketches(document_lines(spark.createDataFrame(docs, "doc_id long, text string"))).collect()
    buckets = [b for r in sketches for b in r.sketch]
    assert len(sketches) == 40 and len(buckets) == len(set(buckets))


def test_white_space_and_case_do_not_part_lines(spark):
    texts = ["One  two\tthree", " one two three ", "ONE\x0btwo \f three\r", " \t\r", "one two three"]
    rows = document_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 4} and {r.line for r in rows} == {"one two three"}


def test_no_python_in_plan(spark, odd_docs, no_docs):
    plan = line_sketches(document_lines(odd_docs))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert group_lines(odd_docs).where("kept").count() == 5
    assert group_lines(no_docs).count() == 0
