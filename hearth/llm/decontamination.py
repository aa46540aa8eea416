"""Find benchmark items quoted in documents by greedy string tiling.

Runs of five words shared with an item are seeds.  For each document and item
that share one, the longest common word run that is still free becomes a tile,
again and again, until none of five words is left.  Tiles may stand in any order,
so a reordered passage is caught too.  An item counts as leaked when its tiles
cover enough of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import SHINGLE_WORDS, power_table, shingle_hashes, slices, word_hashes

COVERAGE = 0.8
ITEMS_BYTES = 64 << 20  # benchmark text that tasks hold at once; more is matched in several passes


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to case, punctuation and white space, and each text's first word."""
    return word_hashes(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " "))


class Runs:
    """Words of a text with a hash of any run of them at hand."""

    def __init__(self, words: np.ndarray):
        up, self.down = power_table(len(words) + 1)
        self.size = len(words)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.down[starts]


def _free(starts: np.ndarray, length: int, size: int, tiles: list[tuple[int, int]]) -> np.ndarray:
    """Those of ``starts`` whose run of ``length`` fits into ``size`` words and touches no tile ``(start, length)``."""
    starts = starts[starts + length <= size]
    begins, ends = np.sort([a for a, _ in tiles]), np.sort([a + n for a, n in tiles])
    return starts[np.searchsorted(begins, starts + length) == np.searchsorted(ends, starts, "right")]


def tile(item: Runs, doc: Runs, starts: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(item position, document position, length)``, longest first, then by document position.

    ``starts`` are the document positions at which a run shared with the item may begin, ascending.
    Runs are compared by hash, one length at a time, so a text that repeats itself takes no longer than another.
    """
    tiles: list[tuple[int, int, int]] = []

    def shared(length: int) -> tuple[np.ndarray, ...]:
        """Free runs of this length: item positions and hashes, document positions and hashes where both agree."""
        mine = _free(np.arange(item.size), length, item.size, [(i, n) for i, _, n in tiles])
        theirs = _free(starts, length, doc.size, [(j, n) for _, j, n in tiles])
        keys, found = item.hashes(mine, length), doc.hashes(theirs, length)
        same = np.isin(found, keys)
        return mine, keys, theirs[same], found[same]

    starts = shared(least)[2]
    longest = min(item.size, doc.size)
    while len(starts) and longest >= least:
        low = least - 1
        while low < longest:  # a shared run holds shared runs of every lesser length, so halving finds the longest
            middle = (low + longest + 1) // 2
            low, longest = (middle, longest) if len(shared(middle)[2]) else (low, middle - 1)
        if longest < least:
            break
        mine, keys, theirs, found = shared(longest)
        places: dict[int, list[int]] = {}
        for i, key in zip(mine[::-1].tolist(), keys[::-1].tolist()):
            places.setdefault(key, []).append(i)
        used = np.zeros(item.size, bool)
        while len(theirs):
            options = places[int(found[0])]
            while options and used[options[-1]:options[-1] + longest].any():
                options.pop()
            if options:
                used[options[-1]:options[-1] + longest] = True
                tiles.append((options[-1], int(theirs[0]), longest))
                rest = slice(np.searchsorted(theirs, theirs[0] + longest), None)
            else:
                rest = found != found[0]  # the item has no such run left
            theirs, found = theirs[rest], found[rest]
        longest -= 1
    return tiles


@dataclass
class BenchmarkIndex:
    """Word hashes of benchmark items and the sorted runs of five words that lead to them."""

    item_ids: list[int | None]
    words: np.ndarray
    at: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray

    @classmethod
    def build(cls, items: pa.Table) -> BenchmarkIndex:
        words, at = plain_words(items["text"].combine_chunks())
        seeds, owner = shingle_hashes(words, at)
        order = np.argsort(seeds, kind="stable")
        return cls(items["item_id"].to_pylist(), words, at, seeds[order], owner[order])

    def leaks(self, texts: pa.Array, coverage: float) -> list[tuple[int, int, float, int]]:
        """``(text, item, covered share, number of tiles)`` of each leaked item."""
        words, at = plain_words(texts)
        runs, whose = shingle_hashes(words, at)
        if not len(self.seeds) or not len(runs):
            return []
        spot = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[spot] == runs)
        found = []
        for text in np.unique(whose[hits]):
            own = hits[whose[hits] == text]
            first = np.unique(spot[own])
            last = np.searchsorted(self.seeds, self.seeds[first], "right")
            items = np.unique(np.concatenate([self.owner[a:b] for a, b in zip(first, last)])).tolist()
            size = at[text + 1] - at[text]
            if size < SHINGLE_WORDS:  # its one run is the whole text, and so is the item's
                found += [(int(text), k, 1.0, 1) for k in items]
                continue
            doc, starts = Runs(words[at[text]:at[text + 1]]), own - np.searchsorted(whose, text)
            for k in items:
                item = Runs(self.words[self.at[k]:self.at[k + 1]])
                tiles = tile(item, doc, starts)
                share = sum(n for _, _, n in tiles) / item.size
                if share >= coverage:
                    found.append((int(text), k, share, len(tiles)))
        return found


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark in parts of bounded size, usually one."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEMS_BYTES
    for k in range(parts):
        part = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        yield BenchmarkIndex.build(part.toArrow())


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every leaked item: ``(doc_id, item_id, coverage, n_tiles)`` per document and benchmark item.

    Null and empty texts leak nothing.  Items under five words are too common within
    texts to tell a leak, so only a document that consists of one leaks it.  Rows with a null id are searched as others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, coverage double, n_tiles int"

    def search(index: BenchmarkIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    rows = index.leaks(batch.column("text"), coverage)
                    ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                    yield pa.record_batch({
                        "doc_id": ids, "item_id": pa.array([index.item_ids[r[1]] for r in rows], pa.int64()),
                        "coverage": pa.array([r[2] for r in rows], pa.float64()), "n_tiles": pa.array([r[3] for r in rows], pa.int32())})
        return run

    found = None
    for index in _indexes(benchmark):
        part = texts.mapInArrow(search(index), schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text_col: str = "text") -> DataFrame:
    """Documents that leak no benchmark item, with all their columns."""
    def clean(index: BenchmarkIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, text_col):
                    keep = np.ones(batch.num_rows, bool)
                    keep[[r[0] for r in index.leaks(batch.column(text_col), coverage)]] = False
                    yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
