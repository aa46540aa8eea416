"""Vectorised hashing of words and shingles over Arrow text columns.

Tasks hash a whole batch of texts with numpy instead of looping over words.
A batch is cut into slices of bounded size first, so memory follows the slice
(or the single longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset at which each begins (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown when a longer span needs them."""
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:stop]`` of bytes or code points; spans ascend by start."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, low + block, "right")))
        high = int(stops[i:j].max())
        up, down = power_table(max(high - low, block))
        sums = np.zeros(high - low + 1, np.uint64)
        part = data[low:high]
        values = _BYTE_VALUES[part] if part.dtype == np.uint8 else (part + _STEP) * _STEP
        np.cumsum(values * up[:high - low], out=sums[1:])
        out[i:j] = (sums[stops[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out + (stops - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every white-space separated word; returns the hashes and each text's first word index."""
    data, at = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[at] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, stops), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``width`` words within a text; returns the hashes and their text's index.

    A text of fewer words has one shingle, made of all its words; a text without words has none.
    """
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - width + 1
    found, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total = total * _STEP + words[k:k + n]
        whole = owner[:n] == owner[width - 1:]
        found, texts = mix(total[whole]), owner[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            total[has] = total[has] * _STEP + words[at[short[has]] + k]
        found = np.concatenate([found, mix(total ^ _STEP)])
        texts = np.concatenate([texts, short])
        order = np.argsort(texts, kind="stable")
        found, texts = found[order], texts[order]
    return found, texts
