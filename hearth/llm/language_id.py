"""Language identification with character language models.

One interpolated Kneser-Ney trigram model per language is counted over the whole
training corpus.  Letters are folded to 8 bits, so a trigram is a 24-bit hash and
a model holds at most 2**24 of them, however large the corpus.  Models are sorted
hash arrays with one column of log-probabilities per language.  A text gets the
language with the lowest cross-entropy per character.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import slices

UNDETERMINED = "und"
CALIBRATION_SHARE = 0.999  # share of a language's own texts that its limit accepts


@functools.cache
def _letter_codes() -> np.ndarray:
    """Code of every character: 1 to 255 for letters, 0 for anything else."""
    return np.array([1 + c % 255 if unicodedata.category(chr(c))[0] in "LM" else 0 for c in range(0x110000)], np.uint8)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram hashes of all texts end to end, and each text's first index.

    Case is ignored and runs of other characters than letters count as one gap.
    Every text starts and ends with a gap; a text without letters has no trigram.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    joined = "\n\n".join(texts.to_pylist()) + "\n\n"
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 2)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)  # one gap between words
    at = np.concatenate([[0], np.cumsum(kept)[ends - 1]]) if len(ends) else np.zeros(1, np.int64)
    codes = np.concatenate([[0, 0], codes[kept]]).astype(np.uint32)
    grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    # A gap after a gap says nothing about the language.
    told = (grams & 0xFFFF) != 0
    return grams[told], np.concatenate([[0], np.cumsum(told)])[at]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            grams, at = trigrams(batch.column("text"))
            langs = pc.dictionary_encode(batch.column("lang"))
            owner = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(at))
            keys, counts = np.unique(owner << 24 | grams, return_counts=True)
            yield pa.record_batch({"lang": langs.dictionary.take(pa.array(keys >> 24)), "gram": keys & 0xFFFFFF, "n": counts})


@dataclass
class LanguageModels:
    """Log-probabilities of trigrams per language, with a dense back-off for unseen ones."""

    langs: list[str]
    grams: np.ndarray  # sorted trigram hashes seen in any language
    seen: np.ndarray  # log-probability of each, by language
    backoff: np.ndarray  # log-weight of each two-letter context, by language
    bigrams: np.ndarray  # smoothed log-probability of each two-letter hash, by language

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters scored."""
        grams, at = trigrams(texts)
        total = np.zeros((len(grams) + 1, len(self.langs)))
        if len(grams):
            spot = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            logs = self.seen[spot]
            new = np.flatnonzero(self.grams[spot] != grams)
            logs[new] = self.backoff[grams[new] >> 8] + self.bigrams[grams[new] & 0xFFFF]
            np.cumsum(logs, axis=0, out=total[1:], dtype=np.float64)
        n = np.diff(at)
        return -(total[at[1:]] - total[at[:-1]]) / np.maximum(n, 1)[:, None], n


def _smooth(counts: np.ndarray, context: np.ndarray, lower: np.ndarray, n_contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted probability of each entry plus its share of the lower order; and each context's back-off weight."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    total = np.bincount(context, counts, n_contexts)
    weight = np.where(total > 0, discount * np.bincount(context, minlength=n_contexts) / np.maximum(total, 1), 1.0)
    return (counts - discount) / total[context] + weight[context] * lower, weight


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's sorted trigram hashes and their counts."""
    langs = sorted(counts)
    grams = np.unique(np.concatenate([counts[lang][0] for lang in langs]))
    seen, backoff, bigrams = (np.empty((n, len(langs)), np.float32) for n in (len(grams), 1 << 16, 1 << 16))
    every = np.arange(1 << 16)
    for k, lang in enumerate(langs):
        keys, n = counts[lang]
        pairs, left = np.unique(keys & 0xFFFF, return_counts=True)  # different letters before each pair
        single = np.bincount(pairs & 0xFF, minlength=256)
        letter = (single + 0.5) / (single.sum() + 128)
        p2, weight2 = _smooth(left.astype(float), pairs >> 8, letter[pairs & 0xFF], 256)
        two = weight2[every >> 8] * letter[every & 0xFF]
        two[pairs] = p2
        p3, weight3 = _smooth(n.astype(float), keys >> 8, two[keys & 0xFFFF], 1 << 16)
        three = weight3[grams >> 8] * two[grams & 0xFFFF]
        three[np.searchsorted(grams, keys)] = p3
        seen[:, k], backoff[:, k], bigrams[:, k] = np.log(three), np.log(weight3), np.log(two)
    return LanguageModels(langs, grams, seen, backoff, bigrams)


def train_language_models(labelled: DataFrame) -> LanguageModels | None:
    """Count trigrams over every row of ``labelled(text, lang)`` and fit the models; None without usable rows."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    lang = pc.dictionary_encode(counts["lang"].combine_chunks()) if counts.num_rows else None
    if lang is None:
        return None
    owner, grams, n = lang.indices.to_numpy(), counts["gram"].to_numpy(), counts["n"].to_numpy()
    order = np.lexsort((grams, owner))
    owner, grams, n = owner[order], grams[order], n[order]
    edges = np.searchsorted(owner, np.arange(len(lang.dictionary) + 1))
    return kneser_ney({name: (grams[a:b], n[a:b]) for name, a, b in zip(lang.dictionary.to_pylist(), edges, edges[1:])})


def predict_language(docs: DataFrame, models: LanguageModels | None, limits: dict[str, float] | None = None) -> DataFrame:
    """Replace ``text`` by ``lang_pred, score, nats_per_char`` and ``rejected``.

    ``lang_pred`` is the best language, or ``und`` for a text that is null or has
    no letter.  ``score`` is the posterior of the best language over at most 100
    characters' worth of evidence.  ``rejected`` marks texts that fit their best
    language worse than its limit, so they are likely in none of the languages.
    Columns that already have one of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "nats_per_char", "rejected")
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                columns = {f.name: batch.column(f.name) for f in others}
                if models is None:
                    best, known = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows, bool)
                    score = nats = np.zeros(batch.num_rows)
                    names, limit = np.array([UNDETERMINED]), np.zeros(1)
                else:
                    cost, n = models.cross_entropy(batch.column("text"))
                    letters = pc.match_substring_regex(pc.fill_null(batch.column("text"), ""), r"\p{L}")
                    known, best = (n > 0) & letters.to_numpy(zero_copy_only=False), cost.argmin(axis=1)
                    nats = cost.min(axis=1)
                    score = 1 / np.exp(-(cost - nats[:, None]) * np.minimum(n, 100)[:, None]).sum(axis=1)
                    names = np.array(models.langs)
                    limit = np.array([(limits or {}).get(x, np.inf) for x in models.langs])
                yield pa.record_batch(columns | {
                    "lang_pred": pa.array(np.where(known, names[best], UNDETERMINED).tolist(), pa.string()),
                    "score": np.where(known, score, 0.0), "nats_per_char": np.where(known, nats, 0.0),
                    "rejected": pa.array(~known | (nats > limit[best]))})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(run, f"{kinds}, lang_pred string, score double, nats_per_char double, rejected boolean")


def rejection_limits(labelled: DataFrame, models: LanguageModels | None) -> dict[str, float]:
    """Cross-entropy that ``CALIBRATION_SHARE`` of each language's own texts stay under, over every row of ``labelled``."""
    if models is None:
        return {}
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    scored = predict_language(rows, models).where("lang = lang_pred")
    limits = scored.groupBy("lang").agg(F.percentile_approx("nats_per_char", CALIBRATION_SHARE).alias("limit"))
    return {r["lang"]: r["limit"] for r in limits.collect()}
