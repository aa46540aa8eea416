"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random lines.  Two close vectors land near each
other on most lines, others on few.  Sorting a single line keeps a fixed share of
all vectors in every window, so lines are taken in bundles: vectors that lie on
the same side of the origin on each line of a bundle form a run, and only members
of a run are looked at.  There, every vector counts on how many of all lines each
other member falls into the window around it; pairs that reach the calibrated
count are verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.grouping import comparison_cells, connected_components, joined_labels
from hearth.llm.text_arrays import mix
from hearth.session import checkpoint_root

COSINE = 0.95
RECALL = 0.998  # share of pairs at exactly COSINE that the bundles and the count let through
WINDOW = 3.0  # half width of a window, in standard deviations of a pair at COSINE
CELL, TASK_ROWS = 1500, 10_000  # members compared with each other, and rows of many such cells in one task


def plan(rows: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Lines per bundle, growing with the logarithm of the table, and bundles needed for the recall."""
    lines = max(4, min(30, math.ceil(math.log2(max(rows, 2)))))
    meet = (1 - math.acos(cosine) / math.pi) ** lines
    return lines, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def least_collisions(lines: int) -> int:
    """Collisions that a pair at the threshold misses with a chance of about one in a million."""
    inside = math.erf(WINDOW / math.sqrt(2))
    return math.floor(lines * inside - 5 * math.sqrt(lines * inside * (1 - inside)) - 1)


def directions(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(1234).standard_normal((size, count))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _runs(sides: np.ndarray, lines: int, bundles: int) -> np.ndarray:
    """Run key of every vector in every bundle."""
    bits = sides[:, :lines * bundles].reshape(len(sides), bundles, lines) @ (np.uint64(1) << np.arange(lines, dtype=np.uint64))
    return mix(bits + (np.arange(bundles, dtype=np.uint64) << np.uint64(40))).view(np.int64)


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = COSINE) -> DataFrame:
    """Vectors linked by a cosine of ``cosine`` or more: ``(id, n_links, component_id, kept)`` per row.

    ``n_links`` counts the other vectors linked directly and ``component_id`` is
    the smallest id reachable over links.  Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing, nor do vectors of
    different lengths.  Rows that repeat an id are vectors of their own in the
    counts of others.  A row with a null id links with nothing.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"))
    usable = rows.where(fine & F.col("id").isNotNull())
    # Equal vectors are compared once, as their smallest id with a weight.
    classes = usable.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    members = usable.join(classes, "v").select("id", "first")
    unique = classes.select(F.col("first").alias("id"), F.size("v").alias("dims"), "v", "copies")

    lines, bundles = plan(unique.count(), cosine)
    window, counted = WINDOW * math.sqrt(2 - 2 * cosine), min(64, lines * bundles)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims = batch.column("id").to_numpy(), batch.column("dims").to_numpy()
            for d in np.unique(dims):
                own = np.flatnonzero(dims == d)
                v = _unit(np.stack([np.asarray(x) for x in batch.column("v").take(pa.array(own)).to_numpy(zero_copy_only=False)]))
                keys = _runs(v @ directions(d, lines * bundles) > 0, lines, bundles) ^ np.int64(d)
                yield pa.record_batch({"bucket": keys.ravel(), "id": np.repeat(ids[own], bundles)})

    def compare(task: pa.Table) -> pa.Table:
        """Links among the members of each cell; a task holds many cells."""
        task = task.sort_by([(c, "ascending") for c in ("dims", "bucket", "left", "right", "id")])
        found = []
        for d in set(task["dims"].to_pylist()):
            rows = task.filter(pc.equal(task["dims"], d))
            bucket, left, right, part, copies, ids = (rows[c].to_numpy() for c in ("bucket", "left", "right", "part", "copies", "id"))
            _, first, which = np.unique(ids, return_index=True, return_inverse=True)
            v = _unit(np.stack(rows["v"].take(pa.array(first)).to_numpy()))
            spots = v @ directions(d, lines * bundles)
            keys = _runs(spots > 0, lines, bundles) ^ np.int64(d)
            mine = (keys[which] == bucket[:, None]).argmax(axis=1)
            cell = np.cumsum((np.diff(bucket, prepend=bucket[:1]) != 0) | (np.diff(left, prepend=left[:1]) != 0)
                             | (np.diff(right, prepend=right[:1]) != 0))
            near, spots = [], spots[:, :counted].astype(np.float32)
            for step in range(1, len(ids)):
                i = np.flatnonzero(cell[step:] == cell[:-step])
                if not len(i):
                    break
                j = i + step
                fit = (left[i] == right[i]) | (part[i] != part[j])
                i, j = i[fit], j[fit]
                meet = (np.abs(spots[which[i]] - spots[which[j]]) <= window).sum(axis=1) >= least_collisions(counted)
                i, j = i[meet], j[meet]
                close = np.einsum("nd,nd->n", v[which[i]], v[which[j]]) >= cosine
                near.append((i[close], j[close]))
            if not near:
                continue
            i, j = (np.concatenate(x) for x in zip(*near))
            # A pair that met in an earlier bundle is counted there.
            same = (keys[which[i]] == keys[which[j]]).argmax(axis=1)
            new = same == mine[i]
            a, b = which[i], which[j]
            n = len(first)
            links = np.bincount(a[new], copies[j[new]], n) + np.bincount(b[new], copies[i[new]], n)
            labels = joined_labels(a, b, n)
            told = np.unique(np.concatenate([a, b]))
            found.append(pa.table({"id": ids[first][told], "links": links[told].astype(np.int64), "label": ids[first][labels[told]]}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "label")})

    runs = unique.select("id", "dims", "v").mapInArrow(spread, "bucket long, id long")
    sizes = runs.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    cells = comparison_cells(runs.join(sizes, "bucket"), CELL).checkpoint()
    tasks = 1 + cells.count() // TASK_ROWS
    cells = cells.withColumn("task", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(tasks))).join(unique, "id")
    found = cells.groupBy("task").applyInArrow(compare, "id long, links long, label long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    known = (members.join(classes.select("first", "copies"), "first")
             .join(links.withColumnRenamed("id", "first"), "first", "left")
             .join(groups.toDF("first", "component"), "first", "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    alone = rows.where(~F.coalesce(fine & F.col("id").isNotNull(), F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
