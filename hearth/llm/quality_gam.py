"""Text quality scores from a generalised additive model with pairwise interactions.

Each feature of a text is put into one of a few bins.  Boosting goes through the
features in turn, fitting one shallow tree per step to what is still unexplained;
all trees of a feature add up to one lookup table.  The pairs of features that
explain most of the rest get two-dimensional tables the same way.  Scoring a text
is a sum of table entries.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import mix, shingle_hashes, slices, word_hashes

FEATURES = ["length", "word_length", "letters", "capitals", "digits", "signs", "stray_signs",
            "repeated_words", "word_after_itself", "repeated_phrases", "words_per_line"]
TRAINING_ROWS = 50_000  # labelled rows the model is fitted on, at most
KEEP_SCORE = 0.7
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 120, 0.15


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of every character: 1 small letter, 2 capital, 3 digit, 4 sentence mark, 5 other sign, 0 space."""
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        k = unicodedata.category(chr(c))
        table[c] = 2 if k == "Lu" else 1 if k[0] in "LM" else 3 if k[0] == "N" else 0 if k[0] in "ZC" else 5
    table[[ord(c) for c in ".,;:?'\"()-"]] = 4
    return table


def _distinct_share(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Share of entries that differ from all others of their text; 1 without entries."""
    _, first = np.unique(mix(keys ^ mix(owner.astype(np.uint64))), return_index=True)
    total = np.bincount(owner, minlength=n)
    return np.where(total > 0, np.bincount(owner[first], minlength=n) / np.maximum(total, 1), 1.0)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    n, lengths = len(texts), pc.utf8_length(texts).to_numpy().astype(np.int64)
    kinds = _kinds()[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.cumsum(lengths)
    count = np.empty((6, n))
    for k in range(6):
        at = np.searchsorted(np.flatnonzero(kinds == k), np.concatenate([[0], ends]))
        count[k] = np.diff(at)
    solid = np.maximum(count[1:].sum(axis=0), 1)
    letters = np.maximum(count[1] + count[2], 1)
    words, at = word_hashes(texts)
    owner, n_words = np.repeat(np.arange(n), np.diff(at)), np.diff(at)
    again = np.zeros(n)
    if len(words) > 1:
        again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    shingles, whose = shingle_hashes(words, at, 3)
    lines = pc.count_substring(texts, "\n").to_numpy() + 1
    return np.column_stack([
        np.log1p(lengths), solid / np.maximum(n_words, 1), (count[1] + count[2]) / solid, count[2] / letters,
        count[3] / solid, count[4] / solid, count[5] / solid, 1 - _distinct_share(words, owner, n),
        again / np.maximum(n_words, 1), 1 - _distinct_share(shingles, whose, n), np.log1p(n_words / lines)])


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of ``depth`` levels fitted to gradient and curvature sums per bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = np.where((left_h > 1) & (right_h > 1), left_g * _leaf(left_g, left_h) + right_g * _leaf(right_g, right_h), -np.inf)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() * _leaf(g.sum(), h.sum()) + 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell of the best cross of one cut on each of two features, and how much it explains."""
    best, values = -np.inf, np.zeros_like(g)
    for i, j in itertools.product(range(1, g.shape[0]), range(1, g.shape[1])):
        blocks = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
        leaves = [_leaf(g[b].sum(), h[b].sum()) for b in blocks]
        gain = sum(g[b].sum() * v for b, v in zip(blocks, leaves))
        if gain > best:
            best, values = gain, np.zeros_like(g)
            for b, v in zip(blocks, leaves):
                values[b] = v
    return values, best


@dataclass
class QualityModel:
    """Bin edges and lookup tables; without training rows every text scores the same."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance, from 0 to 1, that each row of features is a text of good quality."""
        total = np.full(len(features), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k])]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], features[:, a]), np.searchsorted(self.coarse[b], features[:, b])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the tables to labels 0 and 1."""
    if not len(labels):
        return QualityModel()
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = QualityModel(start=float(np.log(share / (1 - share))))
    cut = lambda x, n: np.unique(np.quantile(x, np.arange(1, n) / n))
    model.edges = [cut(x, BINS) for x in features.T]
    model.coarse = [cut(x, PAIR_BINS) for x in features.T]
    bins = [np.searchsorted(e, x) for e, x in zip(model.edges, features.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = (np.bincount(bins[k], x, len(table)) for x in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[k]]

    wide = [np.searchsorted(e, x) for e, x in zip(model.coarse, features.T)]
    size = [len(e) + 1 for e in model.coarse]

    def cells(a: int, b: int) -> list[np.ndarray]:
        return [np.bincount(wide[a] * size[b] + wide[b], x, size[a] * size[b]).reshape(size[a], size[b]) for x in slopes()]

    gains = {(a, b): _pair_tree(*cells(a, b))[1] for a, b in itertools.combinations(range(features.shape[1]), 2)
             if min(size[a], size[b]) > 1}
    model.pairs = {pair: np.zeros((size[pair[0]], size[pair[1]])) for pair in sorted(gains, key=gains.get)[-PAIRS:]}
    for _ in range(ROUNDS // 6):
        for (a, b), table in model.pairs.items():
            step = RATE * _pair_tree(*cells(a, b))[0]
            table += step
            total += step[wide[a], wide[b]]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    """Turn ``(doc_id, text)`` into ``(doc_id, features)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                values = text_features(batch.column("text"))
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "features": pa.array(list(values), pa.list_(pa.float64()))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels ``(doc_id, quality)`` that a model learns: about ``TRAINING_ROWS`` at most, picked by a hash of their id."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, TRAINING_ROWS / max(1, marked.count()))
    return marked.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learns from; their few ids go to every task, so that no text is shuffled."""
    return docs.join(F.broadcast(training_labels(labels).select("doc_id")), "doc_id", "left_semi")


def train(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``features(doc_id, features)`` joined with ``labels(doc_id, quality)``.

    Only the rows of ``training_labels`` reach the driver; each is a short list of numbers.
    """
    rows = features.join(F.broadcast(training_labels(labels)), "doc_id").select("doc_id", "features", "quality").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return QualityModel()
    values = rows["features"].combine_chunks().values.to_numpy().reshape(rows.num_rows, -1)
    return fit(values, rows["quality"].to_numpy().astype(float))


def score_features(features: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` from a table of features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(values)})
    return features.mapInArrow(run, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: QualityModel, least: float = KEEP_SCORE, text_col: str = "text") -> DataFrame:
    """Documents that score ``least`` or more, with all their columns; all of them if the model had no labels."""
    if not model.tables:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_col):
                yield batch.filter(pa.array(model.score(text_features(batch.column(text_col))) >= least))
    return docs.mapInArrow(run, docs.schema)
