"""Hard negatives for training embeddings: close rows of another label, but not as close as the positives.

Each vector is cut into segments, and of each segment its mean and its deviation
from the mean are kept.  The inner product of two segments is the product of
their means, times their length, plus or minus at most the product of their
deviations.  These bounds drop most rows for an anchor; the rest are bounded
again by shorter segments, and only what is left is scored exactly.

Anchors and rows are dealt into blocks, and each pair of blocks is one task of
bounded size, so neither side has to fit into a task or a broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

SCALE = 256  # fixed-point steps in one unit of a component
LARGEST = 2**23  # of a fixed-point component, so that scores are exact
SEGMENTS = (8, 4)  # components in a segment, coarse to fine
ANCHOR_BLOCK, ROW_BLOCK = 2_000, 50_000
LOWEST, HIGHEST = -2**62, 2**62


class Segmented:
    """Vectors with the means and deviations of their segments at every level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        for width in SEGMENTS:
            starts = np.arange(0, vectors.shape[1], width)
            sizes = np.diff(starts, append=vectors.shape[1])
            means = np.add.reduceat(vectors, starts, axis=1) / sizes
            apart = vectors - np.repeat(means, sizes, axis=1)
            deviations = np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))
            # The last column leaves room for rounding.
            self.levels.append((means * np.sqrt(sizes), np.hstack([deviations, norm * 1e-6])))


def best_rows(rows: Segmented, among: np.ndarray, anchor: Segmented, i: int, count: int,
              ranges: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``among`` that may be in the best ``count`` of any range of scores, with their exact scores."""
    for level in range(len(SEGMENTS)):
        (means, deviations), (own_means, own_deviations) = rows.levels[level], anchor.levels[level]
        whole = len(among) == len(means)
        middle = (means if whole else means[among]) @ own_means[i]
        spread = (deviations if whole else deviations[among]) @ own_deviations[i]
        low, high = middle - spread, middle + spread
        keep = np.zeros(len(among), bool)
        for least, most in ranges:
            inside = low[(low >= least) & (high <= most)]
            enough = np.partition(inside, -count)[-count] if len(inside) > count else least
            keep |= (high >= max(least, enough)) & (low <= most)
        among = among[keep]
    return among, np.rint(rows.vectors[among] @ anchor.vectors[i]).astype(np.int64)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of numbers, filled up with zeros to one length."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size))
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _pair_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, compare, schema: str) -> DataFrame:
    """Bring each block of anchors together with each block of rows."""
    left, right = 1 + n_anchors // ANCHOR_BLOCK, 1 + n_rows // ROW_BLOCK

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    return (dealt(anchors, "x", left, "y", right).groupBy("x", "y")
            .cogroup(dealt(rows, "y", right, "x", left).groupBy("x", "y")).applyInArrow(compare, schema))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives, best first.

    A score is the inner product of two vectors in fixed point (components times
    ``SCALE``, rounded down), so it is exact and the same in every run; ties go
    to the smaller id.  An anchor's positives are the ``positives`` best other
    rows of its label.  Its negatives for one positive are the ``negatives`` best
    rows of other labels with a score between the two ``percent`` of the
    positive's, so that unlabelled positives above the range stay out.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``; fewer rows where fewer exist.  Rows with a null id, label or
    vector, a null or non-finite component or one beyond ``LARGEST / SCALE`` take
    no part.  Shorter vectors count as filled up with zeros.  Of rows that repeat
    an id, the one with the smallest label, then vector, counts.
    """
    checkpoint_root(vectors.sparkSession)
    fixed = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / SCALE, F.lit(False)))
    rows = vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), is_anchor.alias("anchor"), F.struct(F.col(label_col).alias("label"), fixed.alias("v")).alias("r"))
    rows = rows.groupBy("id").agg(F.min("r").alias("r"), F.max("anchor").alias("anchor")).select("id", "r.*", "anchor").checkpoint()
    n_rows, n_anchors, size = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    size, anchors, rows = max(size, 1), rows.where("anchor").drop("anchor"), rows.drop("anchor").toDF("id", "label", "v")

    def sides(a: pa.Table, b: pa.Table):
        """For each anchor of a block: its number, id, row and the rows of its label."""
        labels, ids = b["label"].to_numpy(), b["id"].to_numpy()
        own, blocks = a["label"].to_numpy(), (Segmented(_matrix(a["v"], size)), Segmented(_matrix(b["v"], size)))
        for i, anchor_id in enumerate(a["id"].to_pylist()):
            yield i, anchor_id, ids, labels == own[i], *blocks

    def table(found: list[tuple], names: list[str]) -> pa.Table:
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table({c: pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for c, x in zip(names, columns)})

    def find_positives(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            for i, anchor_id, ids, same, block, others in sides(a, b):
                near, scores = best_rows(others, np.flatnonzero(same & (ids != anchor_id)), block, i, positives, [(LOWEST, HIGHEST)])
                top = _best(ids[near], scores, positives)
                found.append((np.full(len(top), anchor_id), ids[near][top], scores[top]))
        return table(found, ["id", "positive_id", "positive_score"])

    def find_negatives(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            wanted = a["positives"].to_pylist()
            for i, anchor_id, ids, same, block, others in sides(a, b):
                ranges = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in wanted[i]]
                near, scores = best_rows(others, np.flatnonzero(~same), block, i, negatives, ranges)
                for p, (least, most) in zip(wanted[i], ranges):
                    fit = np.flatnonzero((scores >= least) & (scores <= most))
                    top = fit[_best(ids[near][fit], scores[fit], negatives)]
                    found.append((np.full(len(top), anchor_id), np.full(len(top), p["id"]), np.full(len(top), p["score"]),
                                  ids[near][top], scores[top]))
        return table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(df: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
        """The best of what the blocks found; each gave ``count`` rows of a key at most."""
        place = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc(score), other))
        return df.withColumn("rank", place).where(F.col("rank") <= count)

    close = _pair_blocks(anchors, rows, n_anchors, n_rows, find_positives, "id long, positive_id long, positive_score long")
    close = ranked(close, ["id"], "positive_score", "positive_id", positives).groupBy("id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = _pair_blocks(anchors.join(close, "id"), rows, n_anchors, n_rows, find_negatives,
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
