"""Remove passages of 100 bytes or more that stand earlier in the corpus.

A full suffix array holds a record per byte, many times the corpus.  This one is
sparse: every 100-byte window is represented by its anchor, the 24-byte string in
it with the least hash, and neighbouring windows with the same anchor form one
segment.  Equal windows have equal anchors, so only segments whose anchor recurs
can hold a repeat.  Of those,

- segments that repeat as a whole are found by their content's hash;
- where segments share an anchor but differ, the windows of each different
  segment's first copy are sorted within range-limited cells and equal
  neighbours compared, as in a suffix array.

Fixed-size filters tell the tasks which anchors recur, so the text itself is only
moved for documents that lose something.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.grouping import KeyFilter
from hearth.llm.text_arrays import mix, slices, span_hashes, utf8_bytes
from hearth.session import checkpoint_root, new_work_dir

LENGTH = 100
ANCHOR = 24
BLOCK = 1 << 18  # windows handled at once
STRETCH = 1 << 20  # bytes of a document whose repeated windows one task joins into spans
SLOT_BITS = 28
CELL_SEGMENTS = 40_000  # segments whose windows one task sorts; a busier anchor is counted by shuffled windows

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 24 bytes that start at each position."""
    data = np.ascontiguousarray(data)
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    out = eight[:-16] * _A
    out += eight[8:-8]
    out *= _B
    out += eight[16:]
    out ^= out >> np.uint64(31)
    out *= _C
    out ^= out >> np.uint64(33)
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n, have = len(x) - width + 1, 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:n], x[width - have:width - have + n])


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut all windows into segments: text index, first byte in it, windows, anchor hash, content hash."""
    found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
    edges = at[1:-1]
    for low in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[low:low + BLOCK + LENGTH - 1]
        keys = anchor_hashes(part)
        rank = keys >> np.uint64(20) << np.uint64(20)
        rank |= np.arange(len(keys), dtype=np.uint64)
        least = (sliding_min(rank, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFF)).astype(np.int64)
        changes = np.flatnonzero(least[1:] != least[:-1]) + 1
        inner = edges[(edges > low) & (edges < low + len(part))] - low
        # Windows over the border of two texts are cut out.
        starts = np.unique(np.concatenate([[0], changes, inner, np.maximum(inner - LENGTH + 1, 0)]))
        starts = starts[starts < len(least)]
        stops = np.append(starts[1:], len(least))
        owner = np.searchsorted(at, starts + low, "right") - 1
        whole = stops - 1 + LENGTH + low <= at[owner + 1]
        starts, stops, owner = starts[whole], stops[whole], owner[whole]
        found.append([owner, starts + low - at[owner], stops - starts, keys[least[starts]],
                      span_hashes(part, starts, stops + LENGTH - 1)])
    return tuple(np.concatenate(x) for x in zip(*found))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for whole in batches:
        for batch in slices(whole, "text"):
            data, at = utf8_bytes(batch.column("text"))
            yield (batch.column("doc_id").to_numpy(), data, at, *segments(data, at))


def _slot(anchors: np.ndarray) -> np.ndarray:
    """Anchors are the least hashes of their windows, so they are spread again before they are cut."""
    return (mix(anchors) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _anchor_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, _, _, _, anchors, _ in _cut(batches):
        slots, n = np.unique(_slot(anchors), return_counts=True)
        yield pa.record_batch({"slot": slots, "n": np.minimum(n, 2).astype(np.int32)})


def _recurring(keep: KeyFilter) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, owner, start, windows, anchors, content in _cut(batches):
            on = np.flatnonzero(keep(_slot(anchors).astype(np.int64)))
            yield pa.record_batch({"anchor": anchors[on].view(np.int64), "content": content[on].view(np.int64),
                                   "doc_id": ids[owner[on]], "start": start[on].astype(np.int64), "windows": windows[on].astype(np.int32)})
    return run


def _place_keys(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.astype(np.int64).view(np.uint64)) + start.astype(np.uint64)).view(np.int64)


def _segment_bytes(keep: KeyFilter) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, at, owner, start, windows, anchors, _ in _cut(batches):
            on = np.flatnonzero(keep(_place_keys(ids[owner], start)))
            first = at[owner[on]] + start[on]
            raw = data.tobytes()
            yield pa.record_batch({
                "anchor": anchors[on].view(np.int64), "doc_id": ids[owner[on]], "start": start[on].astype(np.int64),
                "bytes": pa.array([raw[a:b] for a, b in zip(first, first + windows[on] + LENGTH - 1)], pa.binary())})
    return run


def _windows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first byte of every window in rows of segments."""
    parts = rows.column("bytes").to_pylist()
    size = np.array([len(p) for p in parts], np.int64)
    counts = size - LENGTH + 1
    begin = np.cumsum(size) - size
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(begin, counts) + step
    keys = np.empty(len(first), np.uint64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    for a in range(0, len(first), BLOCK):
        keys[a:a + BLOCK] = span_hashes(data, first[a:a + BLOCK], first[a:a + BLOCK] + LENGTH)
    return keys, np.repeat(rows.column("doc_id").to_numpy(), counts), np.repeat(rows.column("start").to_numpy(), counts) + step


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.Table:
    """Join repeated windows that follow each other into byte spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    last = np.append(new[1:], True)[:len(doc)]
    return pa.table({"doc_id": doc[new], "start": start[new], "stop": start[last] + LENGTH})


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _runs(batch.column("doc_id").to_numpy(), batch.column("start").to_numpy()).to_batches()


def _sorted_repeats(cell: pa.Table, chosen: pa.Table) -> pa.Table:
    """Sort the windows of a cell's chosen segments and keep those equal to an earlier one."""
    places = (_place_keys(rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()) for rows in (cell, chosen))
    keys, doc, start = _windows(cell.filter(pa.array(np.isin(*places))))
    order = np.lexsort((start, doc, keys))
    later = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return _runs(doc[later], start[later])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, 1000):
            keys, doc, start = _windows(batch.slice(a, 1000))
            yield pa.record_batch({"key": keys.view(np.int64), "doc_id": doc, "start": start})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans ``(doc_id, start, stop)`` of ``docs(doc_id, text)`` whose 100-byte strings start earlier; they may overlap."""
    spark = docs.sparkSession
    slots = docs.mapInArrow(_anchor_slots, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n"))
    keep = KeyFilter(slots.where("n > 1").select(F.col("slot").cast("long")), SLOT_BITS)
    folder = new_work_dir(spark, "segments")
    docs.mapInArrow(_recurring(keep), "anchor long, content long, doc_id long, start long, windows int").write.parquet(folder)
    found = spark.read.parquet(folder)

    firsts = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).checkpoint()
    again = firsts.where("n > 1").select("anchor", "content", "first")
    copies = found.join(again, ["anchor", "content"]).where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop"))

    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # Later copies are already removed whole, so one copy of each content is enough and a cell holds no more than its contents.
    chosen = firsts.join(mixed.select("anchor"), "anchor").select("anchor", "first.*").checkpoint()
    parts = docs.mapInArrow(_segment_bytes(KeyFilter(chosen.mapInArrow(_chosen_keys, "key long"))),
                            "anchor long, doc_id long, start long, bytes binary")
    busy = mixed.where(F.col("n") > CELL_SEGMENTS).select("anchor").checkpoint()
    cell = F.pmod(F.xxhash64("anchor"), F.lit(1 + (mixed.agg(F.sum("n")).first()[0] or 0) // CELL_SEGMENTS))
    if busy.isEmpty():
        return copies.union(_in_cells(parts.withColumn("cell", cell), chosen.withColumn("cell", cell)))
    parts = parts.join(chosen, ["anchor", "doc_id", "start"], "left_semi").checkpoint()
    windows = parts.join(busy, "anchor", "left_semi").select("doc_id", "start", "bytes").mapInArrow(_window_rows, "key long, doc_id long, start long")
    earliest = windows.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = windows.join(earliest, "key").where(F.struct("doc_id", "start") != F.col("first"))
    near = F.col("start").bitwiseAND(F.lit(-STRETCH))
    spans = (repeats.select("doc_id", "start").repartition("doc_id", near).sortWithinPartitions("doc_id", "start")
             .mapInArrow(_joined, "doc_id long, start long, stop long"))
    quiet = parts.join(busy, "anchor", "left_anti").withColumn("cell", cell)
    return copies.union(_in_cells(quiet, chosen.withColumn("cell", cell))).union(spans)


def _in_cells(parts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Repeats among the chosen segments of each ``cell``; their bytes are moved once, straight to the cell."""
    parts, chosen = parts.drop("anchor").groupBy("cell"), chosen.drop("anchor").groupBy("cell")
    return parts.cogroup(chosen).applyInArrow(_sorted_repeats, "doc_id long, start long, stop long")


def _chosen_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, start = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "start"))
        yield pa.record_batch({"key": _place_keys(doc_id, start)})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans in order, with those that overlap or touch made one."""
    for batch in batches:
        spans = batch.column("spans")
        counts, flat = pc.list_value_length(spans).to_numpy(), spans.flatten()
        base = np.repeat(np.arange(len(counts)) << 32, counts)  # no text has 2**32 bytes, so documents stay apart
        start, stop = (base + pc.struct_field(flat, name).to_numpy() for name in ("start", "stop"))
        order = np.argsort(start)
        start, stop = start[order], np.maximum.accumulate(stop[order])
        first = np.flatnonzero(np.append(True, start[1:] > stop[:-1])[:len(start)])
        start, stop = start[first], stop[np.append(first[1:], len(stop))[:len(first)] - 1]
        at = np.searchsorted(start >> 32, np.arange(len(counts) + 1)).astype(np.int32)
        joined = pa.StructArray.from_arrays([pa.array(x & 0xFFFFFFFF) for x in (start, stop)], ["start", "stop"])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.ListArray.from_arrays(at, joined)})


def _trim(text: str | None, spans: list[dict] | None) -> tuple[bytes, bytes, int]:
    """The text's bytes, those outside all spans, and the number of separate removed runs."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kept, runs, end = [], 0, 0
    for span in sorted(spans or (), key=lambda s: s["start"]):
        if span["start"] > end or not runs:
            kept.append(raw[end:span["start"]])
            runs += 1
        end = max(end, span["stop"])
    kept.append(raw[end:])
    return raw, b"".join(kept), runs


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            spans = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [None] * batch.num_rows
            rows = [_trim(t, s) for t, s in zip(batch.column("text").to_pylist(), spans)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(r[0]) for r in rows], pa.int64()),
                "n_removed": pa.array([len(r[0]) - len(r[1]) for r in rows], pa.int64()),
                "n_spans": pa.array([r[2] for r in rows], pa.int64()), "kept": pa.array([r[1] for r in rows], pa.binary()),
                "kept_sha256": pa.array([hashlib.sha256(r[1]).hexdigest() for r in rows], pa.string())})


def _only(keep: KeyFilter, wanted: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            on = keep(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(on == wanted))
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_bytes: bool = True) -> DataFrame:
    """Every document without the bytes covered by a 100-byte string that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)``; ``kept``
    holds the remaining UTF-8 bytes and can be left out.  A null text is empty.
    Rows with a null id are not compared and stay whole.  Rows that repeat an id
    must repeat its text and count as one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null")).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")).mapInArrow(
            _merged, "doc_id long, spans array<struct<start: long, stop: long>>").checkpoint()
    touched = KeyFilter(spans.select("doc_id"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    whole = texts.mapInArrow(_only(touched, False), texts.schema).mapInArrow(_results, schema)
    cut = texts.mapInArrow(_only(touched, True), texts.schema).join(spans, "doc_id", "left").mapInArrow(_results, schema)
    return whole.union(cut) if keep_bytes else whole.union(cut).drop("kept")
