"""Token ids of a corpus in seekable Zstandard files.

Each file is a run of independent Zstandard frames, so any decoder restores the
plain little-endian ids.  Two skippable frames follow: a document index
(ids and first positions) and the standard seek table with one checksum per
frame.  A reader fetches the tail, finds the frames of the documents it wants
and decompresses only those.

Frames hold whole documents up to ``FRAME_IDS`` ids; a longer document runs over
frames of its own.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.text_arrays import slices, span_hashes
from hearth.session import checkpoint_root, new_work_dir

FRAME_IDS = 1 << 16
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
INDEX_END, TABLE_END = "<QIQ", "<IBI"
CACHE_PIECES = 1_000_000  # pieces whose ids an encoder remembers, about 30 MB
SPACE, WORD, NUMBER, OTHER, UNSURE = range(5)


@functools.cache
def _character_classes() -> np.ndarray:
    """Class of every code point; unassigned ones may differ between libraries and stay unsure."""
    kinds = {"L": WORD, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[c for c in range(0x110000) if unicodedata.category(chr(c)) in ("Cn", "Cs")]] = UNSURE
    table[9:14], table[0x85] = SPACE, SPACE
    table[0x1C:0x20] = UNSURE
    return table


class Encoder:
    """Token ids of whole texts with a byte-level tokenizer, encoding each distinct piece once.

    The tokenizer never joins characters across the end of a word, a number or a
    run of signs, so a text may be cut there and its pieces encoded on their own.
    Where white space, an apostrophe or an unassigned character leaves the border
    open, no cut is made and the piece is longer.  A text that holds one of the
    vocabulary's added tokens, such as an end mark, is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.keys, self.lengths, self.offsets = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.array([len(c) for c in coded], np.int64)
        offsets = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(coded), self.dtype)])
        order = np.argsort(keys)
        keys, lengths, offsets = keys[order], lengths[order], offsets[order]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.lengths, self.offsets = (
            np.insert(old, at, add) for old, add in ((self.keys, keys), (self.lengths, lengths), (self.offsets, offsets)))

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    @staticmethod
    def _cuts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Positions at which a piece starts."""
        kind = np.pad(_character_classes()[chars], (2, 0), constant_values=OTHER)
        before, last, now = kind[:-2], kind[1:-1], kind[2:]
        prior = np.pad(chars[:-1], (1, 0))
        sure = (last != UNSURE) & (now != UNSURE)
        new = np.zeros(len(chars) + 1, bool)
        new[begins] = True
        alone = (prior != 32) & ((before != SPACE) & (before != UNSURE) | np.pad(new[:-2], (1, 0)))
        new[:-1] |= sure & (last != now) & np.where(last == SPACE, alone, (now == SPACE) | (prior != 39))
        new[-1] = False
        return np.flatnonzero(new)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        marked = [i for i, t in enumerate(texts) if any(a in t for a in self.added)]
        if not marked:
            return self._encode_pieces(texts)
        whole = dict(zip(marked, self.tokenizer.encode_batch_fast([texts[i] for i in marked], add_special_tokens=False)))
        coded = self._encode_pieces(["" if i in whole else t for i, t in enumerate(texts)])
        return [np.array(whole[i].ids, self.dtype) if i in whole else ids for i, ids in enumerate(coded)]

    def _encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        text = "".join(texts)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        if not text:
            return [np.zeros(0, self.dtype) for _ in texts]
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        starts = self._cuts(chars, begins)
        stops = np.append(starts[1:], len(chars))
        distinct = pa.array(span_hashes(chars, starts, stops)).dictionary_encode()
        keys, which = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))  # keys are listed as they appear
        if len(self.keys) > CACHE_PIECES:
            self._forget()
        new = self._missing(keys)
        if len(new):
            self._learn(keys[new], [text[starts[i]:stops[i]] for i in first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        counts = self.lengths[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.offsets[at] - ends + counts, counts) + np.arange(ends[-1])]
        edges = np.concatenate([[0], ends])[np.searchsorted(starts, begins)]
        return [ids[a:b] for a, b in zip(edges, edges[1:])]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed_at: float) -> Encoder:
    return Encoder(tokenizer_file)


def shared_encoder(tokenizer_file: str) -> Encoder:
    """The encoder that all tasks of a process use in turn, so that later ones find the pieces of earlier ones."""
    return _encoder(tokenizer_file, os.path.getmtime(tokenizer_file))


def _skippable(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


def write_file(out, docs: Iterator[tuple[int | None, bytes]], width: int, frame_ids: int = FRAME_IDS) -> tuple[int, int]:
    """Write documents ``(doc_id, ids)`` to an open binary file; returns numbers of documents and ids."""
    packer = zstandard.ZstdCompressor(level=3)
    frames, ids, starts, pending, held, total = [], [], [], [], 0, 0

    def flush() -> None:
        nonlocal pending, held
        body = b"".join(pending)
        for at in range(0, len(body), frame_ids * width):
            part = body[at:at + frame_ids * width]
            packed = packer.compress(part)
            frames.append((len(packed), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
            out.write(packed)
        pending, held = [], 0

    for doc_id, body in docs:
        if held + len(body) > frame_ids * width:
            flush()
        ids.append(doc_id)
        starts.append(total)
        pending.append(body)
        held += len(body)
        total += len(body) // width
    flush()
    index = pa.table({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, index.schema) as writer:
        writer.write_table(index)
    body = sink.getvalue().to_pybytes()
    out.write(_skippable(INDEX_MAGIC, body + struct.pack(INDEX_END, total, width, len(body))))
    table = b"".join(struct.pack("<III", *f) for f in frames)
    out.write(_skippable(TABLE_MAGIC, table + struct.pack(TABLE_END, len(frames), 0x80, SEEKABLE)))
    return len(ids), total


class FrameReader:
    """Random access to one token file opened for reading."""

    def __init__(self, file):
        self.file = file
        size, tail = file.size(), struct.calcsize(TABLE_END)
        count, _, magic = struct.unpack(TABLE_END, self._at(size - tail, tail))
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        begin = size - tail - 12 * count
        self.frames = np.frombuffer(self._at(begin, 12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.packed = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        tail = struct.calcsize(INDEX_END)
        self.n_ids, self.width, length = struct.unpack(INDEX_END, self._at(begin - 8 - tail, tail))
        index = pa.ipc.open_file(pa.py_buffer(self._at(begin - 8 - tail - length, length))).read_all()
        self.doc_ids = index["doc_id"].combine_chunks()
        self.starts = np.append(index["start"].to_numpy(), self.n_ids)
        self.first = np.concatenate([[0], np.cumsum(self.frames[:, 1])]) // self.width
        self.kept: tuple[int, bytes] = (-1, b"")

    def _at(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            body = zstandard.ZstdDecompressor().decompress(self._at(int(self.packed[k]), int(self.frames[k, 0])))
            if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != self.frames[k, 2]:
                raise ValueError(f"frame {k} does not match its checksum")
            self.kept = (k, body)
        return self.kept[1]

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document, read from its own frames only."""
        start, stop = int(self.starts[i]), int(self.starts[i + 1])
        k, parts = int(np.searchsorted(self.first, start, "right")) - 1, []
        while start < stop:
            end = min(stop, int(self.first[k + 1]))
            parts.append(self._frame(k)[(start - self.first[k]) * self.width:(end - self.first[k]) * self.width])
            start, k = end, k + 1
        return np.frombuffer(b"".join(parts), f"<u{self.width}")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system a task opens a shared path with; a path without scheme is local."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending id order, one file per partition.

    Returns the manifest ``(part, file, n_docs, n_ids)``, one row per file.  Null
    texts count as empty and null ids come first.  A task that is run again
    writes a new file; files missing from the manifest belong to lost attempts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder = shared_encoder(tokenizer_file)
        end = np.array([end_id], coder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}.zst"

        def coded() -> Iterator[tuple[int | None, bytes]]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    for doc_id, ids in zip(batch.column("id").to_pylist(), coder.encode(batch.column("text").to_pylist())):
                        yield doc_id, ids.tobytes() + end

        with files.open_output_stream(name, compression=None) as out:
            n_docs, n_ids = write_file(out, coded(), coder.dtype.itemsize)
        yield pa.record_batch({"part": [part], "file": [f"{folder}/{name.rsplit('/', 1)[1]}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text).repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    checkpoint_root(docs.sparkSession)
    return ordered.mapInArrow(encode, "part long, file string, n_docs long, n_ids long").checkpoint()


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``(doc_id, start, n_tokens, ids_crc32)`` per document, in file order.

    ``start`` counts the ids of all earlier documents; the checksum covers the
    ids as little-endian 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = file_system(row["file"])
                with files.open_input_file(path) as file:
                    reader = FrameReader(file)
                    sums = [zlib.crc32(reader.document(i).astype("<u4").tobytes()) for i in range(len(reader.doc_ids))]
                    yield pa.record_batch({
                        "doc_id": reader.doc_ids, "start": reader.starts[:-1] + row["before"],
                        "n_tokens": np.diff(reader.starts), "ids_crc32": pa.array(sums, pa.int64())})

    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    count = max(1, manifest.count())
    return files.repartition(count).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files under the cluster's shared checkpoint folder."""
    return new_work_dir(spark, "tokens")
