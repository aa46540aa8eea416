"""Byte-pair encoding and decoding by a file of token ranks.

A text is cut into pieces: contractions, words, numbers, runs of signs and white
space.  A piece that is a token itself is resolved by a minimal perfect hash of
the vocabulary, for all pieces of a batch at once.  Any other piece starts as a
linked list of its bytes; a heap yields the pair of neighbours whose union has the
lowest rank, until no union is a token.
"""

from __future__ import annotations

import base64
import functools
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.text_arrays import mix, slices, span_hashes

KEYS_PER_BUCKET = 4
REMEMBERED = 1_000_000  # merged pieces that a task keeps, about 150 MB
REMEMBERED_CHARS = 100  # longer pieces are merged each time they occur
OTHER, SPACE, LETTER, NUMBER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe


class PerfectHash:
    """Numbers ``n`` different 64-bit keys from 0 to n - 1 without gaps, from one small number per bucket of keys.

    A bucket's number shifts its keys to slots that were free when it was placed,
    largest buckets first; a negative number names the slot of a single key.
    """

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        self.shifts = np.zeros(max(1, self.n // KEYS_PER_BUCKET), np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        sizes = np.diff(starts, append=self.n)
        free, tries = np.ones(self.n, bool), np.arange(64, dtype=np.uint64)[:, None]
        for i in np.argsort(-sizes, kind="stable"):
            own = keys[order[starts[i]:starts[i] + sizes[i]]]
            if len(own) == 1:
                break
            shift = 0
            while True:
                slots = self._slot(own, tries + np.uint64(shift))
                fits = free[slots].all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                shift += len(tries)
            self.shifts[bucket[order[starts[i]]]] = shift + fits.argmax()
            free[slots[fits.argmax()]] = False
        alone = bucket[order[starts[sizes == 1]]]
        self.shifts[alone] = -1 - np.flatnonzero(free)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % np.uint64(len(self.shifts))).astype(np.int64)

    def _slot(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(keys + mix(shifts + np.uint64(1))) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not given gets any number."""
        shifts = self.shifts[self._bucket(keys)]
        return np.where(shifts < 0, -1 - shifts, self._slot(keys, shifts.view(np.uint64)))


@functools.cache
def character_kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, text):
            kinds[points[run.start():run.end()]] = kind
    return kinds


def piece_starts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start; ``begins`` has the first character of each text that is not empty.

    A piece is a run of letters, of numbers or of other signs, each with the blank
    before it; white space up to the last before such a run, or up to the end of the text;
    or an apostrophe that starts a piece with the ending of a contraction.
    """
    kind = character_kinds()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[begins], first[-1] = True, True
    run = first[:-1] | (np.diff(kind, prepend=255) != 0)
    solid = kind != SPACE
    # The last white space before a run stands alone or, if it is a blank, belongs to the run.
    last_space = ~solid & ~first[1:] & np.append(solid[1:], False)
    joined = np.append(False, (last_space & (chars == 32))[:-1])
    start = run & ~joined | last_space
    marks = np.flatnonzero(start & solid & (chars == 39))
    limits = np.append(np.flatnonzero(first[:-1]), len(chars))
    rest = limits[np.searchsorted(limits, marks, "right")] - marks
    for ending in CONTRACTIONS:
        fits = rest > len(ending)
        for k, letter in enumerate(ending, 1):
            fits &= chars[np.minimum(marks + k, len(chars) - 1)] == ord(letter)
        start[marks[fits] + 1] = False
        after = marks[fits] + len(ending) + 1
        start[after[after < len(chars)]] = True
    return np.flatnonzero(start)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair with the lowest rank merges first, the leftmost of equals."""
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # a token at i ends at ends[i]; 0: merged away
    heap = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, middle, stop = heapq.heappop(heap)
        if ends[left] != middle or ends[middle] != stop:
            continue
        ends[left], ends[middle], before[stop] = stop, 0, left
        if stop < size and (rank := ranks.get(piece[left:ends[stop]])) is not None:
            heapq.heappush(heap, (rank, left, stop, ends[stop]))
        if left and (rank := ranks.get(piece[before[left]:stop])) is not None:
            heapq.heappush(heap, (rank, before[left], left, stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class BytePairs:
    """Encoder and decoder of one file with a base64 token and its rank in each line."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = np.full(max(self.ranks.values()) + 1, None)
        self.tokens[list(self.ranks.values())] = list(self.ranks)
        self.tokens = pa.array(self.tokens, pa.large_binary())
        whole = {}
        for token, rank in self.ranks.items():
            try:
                whole[token.decode()] = rank
            except UnicodeDecodeError:
                continue  # part of a character, never a piece
        keys = self._hashes(list(whole))
        self.hash = PerfectHash(keys)
        slots = self.hash(keys)
        self.keys, self.ids = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int32)
        self.keys[slots], self.ids[slots] = keys, list(whole.values())
        self._forget()

    @staticmethod
    def _hashes(pieces: list[str]) -> np.ndarray:
        stops = np.cumsum([len(p) for p in pieces])
        return span_hashes(np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4"), np.append(0, stops[:-1]), stops)

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.merged, self.merged_ends = array("i"), array("q", [0])

    def _merged(self, piece: str) -> int:
        """Merge a piece; returns its place among the merged pieces."""
        self.merged.extend(merge_bytes(piece.encode(), self.ranks))
        self.merged_ends.append(len(self.merged))
        return len(self.merged_ends) - 2

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset at which each text begins."""
        text = "".join(texts)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        if not text:
            return np.zeros(0, np.int32), begins
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        starts = piece_starts(chars, begins[:-1][np.diff(begins) > 0])
        stops = np.append(starts[1:], len(chars))
        keys = span_hashes(chars, starts, stops)
        slots = self.hash(keys)
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(self.known) > REMEMBERED:
            self._forget()
        short = (stops - starts)[missing] <= REMEMBERED_CHARS
        unique, first, which = np.unique(keys[missing[short]], return_index=True, return_inverse=True)
        places, known = np.zeros(len(missing), np.int64), self.known
        found = []
        for key, at in zip(unique.tolist(), missing[short][first].tolist()):
            if key not in known:
                known[key] = self._merged(text[starts[at]:stops[at]])
            found.append(known[key])
        places[short] = np.array(found, np.int64)[which] if found else 0
        places[~short] = [self._merged(text[starts[at]:stops[at]]) for at in missing[~short]]
        ends = np.frombuffer(self.merged_ends, np.int64).copy()
        counts, offsets = np.ones(len(keys), np.int64), slots
        counts[missing], offsets[missing] = (ends[places + 1] - ends[places]), len(self.ids) + ends[places]
        total = np.cumsum(counts)
        pool = np.concatenate([self.ids, np.frombuffer(self.merged, np.int32)]) if len(self.merged) else self.ids
        ids = pool[np.repeat(offsets - total + counts, counts) + np.arange(total[-1])]
        return ids, np.append(0, total)[np.searchsorted(starts, begins)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of ids."""
        parts = self.tokens.take(ids.flatten())
        data, at = parts.buffers()[2], np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1]
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = at[np.append(0, np.cumsum(lengths))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data]).cast(pa.binary())


@functools.cache
def byte_pairs(ranks_file: str) -> BytePairs:
    """One coder for all tasks of a Python worker."""
    return BytePairs(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids)``.

    ``ranks_file`` must be readable on every machine.  Null and empty texts have
    no ids; strings that look like special tokens are ordinary text.  Each row gives one
    row, so repeated rows and null ids stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = coder.encode(part.column("text").fill_null("").to_pylist())
                yield pa.record_batch({"id": part.column("id"), "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(coded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of a row stand for; null lists give no bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, coder.decode(batch.column(ids_col))], [*batch.schema.names, "decoded"])

    kept = coded.drop("decoded")
    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())]))
