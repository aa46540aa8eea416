"""Embedding links against the full cosine matrix."""

from __future__ import annotations

import numpy as np

from hearth.llm.embedding_links import link_embeddings


def test_links_equal_full_matrix(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((260, 32))
    near = [b + rng.standard_normal(32) * s for b, s in zip(base[:40].repeat(4, 0), np.tile([0.0, 0.05, 0.15, 0.33], 40))]
    v = np.concatenate([base, near]).astype(np.float32)
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] + [1.0] * 31), (905, [1.0, 2.0]), (None, [1.0] * 32)]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + odd
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    u = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    linked = u @ u.T >= 0.95
    np.fill_diagonal(linked, False)
    missed = sum(abs(got[i].n_links - n) for i, n in enumerate(linked.sum(1)))
    assert missed <= 0.01 * linked.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(linked.sum(1)))
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)
    for i in range(40):
        if linked[i].any():
            assert got[i].component_id <= min(np.flatnonzero(linked[i]).min(), i)
