"""Near-duplicate documents by weighted MinHash over word shingles.

Documents are bags of five-word shingles, so a phrase repeated ten times weighs
ten times.  A BagMinHash signature is drawn from Poisson processes over each
shingle's weight range: the range is split into the intervals [0,1), [1,2),
[2,4), ..., each with its own process, and a point counts when it lies below the
shingle's weight.  The earliest point per signature component survives, which
makes equal components an unbiased estimate of the weighted Jaccard similarity.

Signatures are banded; documents that share a band are compared inside bounded
cells, where the shingle bags of promising pairs decide exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.grouping import KeyFilter, comparison_cells, connected_components, distinct_buckets
from hearth.llm.text_arrays import mix, shingle_hashes, slices, span_hashes, word_hashes
from hearth.session import checkpoint_root

BANDS, ROWS = 24, 5  # a pair at similarity 0.8 shares a band with chance 0.9999
SIZE = BANDS * ROWS
SIMILARITY = 0.8
BROADCAST_IDS = 2_000_000  # dropped ids up to this number are sent to every task
# Signature agreement under which a pair is not verified: five standard errors below 0.8.
LEAST_AGREEMENT = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / SIZE) ** 0.5


def bag(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, shingle) entries with their number of occurrences."""
    key = mix(shingles ^ (owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)))
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
    weights = np.diff(first, append=len(order))
    return shingles[order[first]], owner[order[first]], weights


def bag_minhash(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray, n: int, size: int = SIZE) -> np.ndarray:
    """Signatures of ``n`` bags, one 16-bit value per component; an empty bag gets zeros."""
    best = np.full(n * size, np.inf)
    levels = [(shingles, owner, np.zeros(len(owner)), np.ones(len(owner)), weights)]
    low = 1
    while len(heavy := np.flatnonzero(weights > low)):
        levels.append((mix(shingles[heavy] + np.uint64(low)), owner[heavy], np.full(len(heavy), float(low)),
                       np.full(len(heavy), float(low)), weights[heavy]))
        low *= 2
    state, doc, start, width, weight = (np.concatenate(x) for x in zip(*levels))
    time = np.zeros(len(doc))
    while len(doc):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time -= np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (width * size)
        draw = mix(state ^ np.uint64(0xA0761D6478BD642F))
        slot = doc * size + (((draw >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        level = start + width * (draw & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32
        counts = level < weight
        np.minimum.at(best, slot[counts], time[counts])
        going = time < best.reshape(n, size).max(axis=1)[doc]
        state, doc, start, width, weight, time = (x[going] for x in (state, doc, start, width, weight, time))
    bits = mix(best.astype(np.float32).view(np.uint32).astype(np.uint64)).astype(np.uint16)
    bits[np.isinf(best)] = 0
    return bits.reshape(n, size)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words, at = word_hashes(pc.utf8_lower(batch.column("text")))
            counts = np.diff(at)
            shingles, owner = shingle_hashes(words, at)
            signs = bag_minhash(*bag(shingles, owner), batch.num_rows)
            raw = words.view(np.uint8)  # the word sequence itself identifies an exact copy
            marks = [span_hashes(part, at[:-1] * 8, at[1:] * 8).view(np.int64) for part in (raw, ~raw)]
            yield pa.record_batch({
                "id": batch.column("id"), "words": counts, "copy_a": marks[0], "copy_b": marks[1],
                "signature": pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(SIZE * 2), batch.num_rows, [None, pa.py_buffer(signs.tobytes())]).cast(pa.binary()),
            })


def _bags_of(keep: KeyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ids = whole.column("id").to_numpy(zero_copy_only=False)
            for batch in slices(whole.filter(pa.array(keep(ids))), "text"):
                words, at = word_hashes(pc.utf8_lower(batch.column("text")))
                shingles, owner = shingle_hashes(words, at)
                stops = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                small = (shingles >> np.uint64(32)).astype(np.uint32)
                yield pa.record_batch({"id": batch.column("id"), "bag": pa.array(
                    [np.sort(small[a:b]).tobytes() for a, b in zip(stops, stops[1:])], pa.binary())})
    return run


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle lists with repeats."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0  # even a full overlap would stay below the threshold
    (x, nx), (y, ny) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(nx[i], ny[j]).sum()
    return shared / (len(a) + len(b) - shared)


def _verify_cell(cell: pa.Table) -> pa.Table:
    """Links inside one cell that join documents not yet joined within it."""
    ids = cell.column("id").to_numpy()
    part, (left,), (right,) = cell.column("part").to_numpy(), set(cell.column("left").to_pylist()), set(cell.column("right").to_pylist())
    signs = np.stack([np.frombuffer(x, np.uint16) for x in cell.column("signature").to_pylist()])
    bags = [np.frombuffer(x, np.uint32) for x in cell.column("bag").to_pylist()]
    agree = np.zeros((len(ids), len(ids)), np.uint8)
    for k in range(SIZE):
        agree += signs[:, k, None] == signs[None, :, k]
    near = np.triu(agree >= LEAST_AGREEMENT * SIZE, 1)
    if left != right:
        near &= part[:, None] != part[None, :]
    i, j = np.nonzero(near)
    order = np.argsort(-agree[i, j].astype(np.int16), kind="stable")
    root, links = np.arange(len(ids)), []
    for a, b in zip(i[order], j[order]):
        if root[a] != root[b] and bag_similarity(bags[a], bags[b]) >= SIMILARITY:
            links.append((ids[a], ids[b]))
            root[root == root[b]] = root[a]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle bags are at least 0.8 similar, directly or through others.

    Returns one row per input row: ``(id_col, group_id, is_kept)``, where
    ``group_id`` is the smallest id of the group and ``is_kept`` marks that one
    document.  Case and white space are ignored.  Null, empty and blank texts
    have no words and stay alone in their own group.  Rows with a null id come
    back with a null group and are kept.  Rows that repeat an id share a group.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = texts.where("id is not null").mapInArrow(
        _fingerprints, "id long, words long, copy_a long, copy_b long, signature binary").checkpoint()
    worded = marked.where("words > 0")
    classes = worded.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first"))
    copies = worded.select("id", "copy_a", "copy_b").join(classes, ["copy_a", "copy_b"]).select("id", "first").distinct()
    firsts = classes.join(worded, (classes["copy_a"] == worded["copy_a"]) & (classes["copy_b"] == worded["copy_b"])
                          & (F.col("first") == F.col("id"))).select("id", "signature").dropDuplicates(["id"])

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring(F.col("signature"), k * (ROWS * 2) + 1, F.lit(ROWS * 2))))
    members = distinct_buckets(firsts.select("id", F.explode(band).alias("bucket"))).checkpoint()
    keep = KeyFilter(members.select("id"))
    bags = texts.where("id is not null").mapInArrow(_bags_of(keep), "id long, bag binary").dropDuplicates(["id"])
    rows = firsts.join(bags, "id")
    cells = comparison_cells(members).join(rows, "id")
    links = cells.groupBy("bucket", "left", "right").applyInArrow(_verify_cell, "a long, b long")

    groups = connected_components(links)
    known = copies.join(groups.toDF("first", "component"), "first", "left").groupBy("id").agg(
        F.min(F.coalesce("component", "first")).alias("group_id"))
    return (docs.select(F.col(id_col)).join(known.withColumnRenamed("id", "_known"), F.col(id_col) == F.col("_known"), "left")
            .select(id_col, F.coalesce("group_id", F.col(id_col)).alias("group_id"))
            .withColumn("is_kept", F.coalesce(F.col("group_id") == F.col(id_col), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    gone = groups.where("not is_kept").select(F.col(id_col).alias("gone_id")).distinct().checkpoint()
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    kept = docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")
    repeated = docs.where(docs[id_col].isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col).checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once)
