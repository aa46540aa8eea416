"""Connected groups, bounded comparison cells and fixed-size filters shared by the duplicate finders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import mix

CELL_ROWS = 2000  # members compared inside one task


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``edges(a, b)``: returns ``(id, component)``.

    Alternates two steps until nothing changes: link each id's larger neighbours
    to its smallest neighbour, then link all smaller neighbours to the smallest.
    Every step is an aggregate and a join, so no group is gathered in one task.
    A checkpoint after each round cuts the lineage.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        both = pairs.union(pairs.select("lo", "hi")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        pairs = both.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = pairs.join(smallest, "hi")
        pairs = (joined.select("hi", F.col("m").alias("lo"))
                 .union(joined.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
                 .distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before:
            return pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct().toDF("id", "component"))
        before = now


def distinct_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets that repeat another bucket's members, and those with a single member.

    ``members(bucket, id)`` comes back with the bucket's ``size``.  Similar rows
    meet in many buckets; comparing them in one of these is enough.
    """
    sets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("bit_xor(xxhash64(id))").alias("x"),
        F.expr("bit_xor(xxhash64(id, 1))").alias("y")).where("size > 1")
    kept = sets.groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    return members.join(kept, "bucket")


def comparison_cells(members: DataFrame, max_rows: int = CELL_ROWS) -> DataFrame:
    """Split buckets above ``max_rows`` into cells, so that each pair of members meets in exactly one.

    Members are dealt into parts by hash and each pair of parts forms a cell
    ``(bucket, left, right)``; ``part`` tells which side a row stands on.
    """
    parts = F.ceil(F.col("size") / max_rows).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    return (members.withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
            .drop("other"))


def joined_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the links ``a[k] - b[k]``."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
        if (labels == before).all():
            return labels


class KeyFilter:
    """A bitmap of fixed size that tells which 64-bit keys may be in a table.

    It never misses a key of the table.  Others pass with a chance that rises
    with the number of keys, which costs extra rows but never changes a result.
    At most ``2**bits`` bits are set, so the driver and each task hold a few
    megabytes whatever the size of the table.
    """

    def __init__(self, keys: DataFrame, bits: int = 26):
        """``keys`` has one column of longs."""
        self.shift = np.uint64(64 - bits)
        name, slot_of = keys.columns[0], self._slot

        def words(batches):
            for batch in batches:
                slot = np.unique(slot_of(batch.column(name).to_numpy(zero_copy_only=False)))
                yield pa.record_batch({"word": (slot >> np.uint64(6)).view(np.int64),
                                       "bit": (np.uint64(1) << (slot & np.uint64(63))).view(np.int64)})

        found = keys.mapInArrow(words, "word long, bit long").groupBy("word").agg(F.expr("bit_or(bit)").alias("bits")).toArrow()
        bitmap = np.zeros(1 << (bits - 6), np.uint64)
        bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        # As part of a function, a worker would hold the bitmap twice: as it was sent and as an array.
        self.words = keys.sparkSession.sparkContext.broadcast(bitmap)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        return (self.words.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
