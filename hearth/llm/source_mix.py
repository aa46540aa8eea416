"""Mix document sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, several passes long if it
has to repeat.  A document copy leaves the queue at its virtual finish time: the
words its source has sent so far divided by the source's target.  Sorting all
copies by finish time and stopping at the total budget gives each source its
share at any point of the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

MAX_REPEATS = 3
BROADCAST_SOURCES = 100_000  # source tables up to this many rows are sent to every task
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float = 1.0,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: ``(source, source_size, target)`` from ``sizes(source, source_size)``.

    Sources take the weights in turn by code point order, null last.  No target
    exceeds ``max_repeats`` times its source's size; what is cut goes to the
    others by weight.  The table has one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    ranked = ranked.withColumn("most", F.col("source_size") * float(max_repeats)).checkpoint()
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    rate, settled = 0.0, -1
    while True:  # each pass fixes at least one more source at its cap, or ends
        capped = F.col("most") <= F.col("weight") * F.lit(rate)
        full, used, open_weight = ranked.agg(
            F.sum(capped.cast("long")), F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if full is None or full == settled or not open_weight:
            break
        settled, rate = full, max(0.0, budget - used) / open_weight
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * F.lit(rate)).alias("target"))


def _running_total(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add the running sum of ``size`` over ``order`` within ``keys`` as one distributed sort.

    Sorted partitions are summed first; a row's total is what earlier partitions
    hold of its key plus the running sum inside its own.
    """
    ranked = rows.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = ranked.groupBy(*keys, "_part").agg(F.sum("size").alias("_sum"))
    earlier = W.partitionBy(*keys).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ahead"))
    inside = W.partitionBy("_part", *keys).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    ranked = ranked.withColumn(name, F.sum("size").over(inside))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in ["_part", *keys]]
    return (ranked.alias("r").join(sums.alias("s"), same).select("r.*", "_ahead")
            .withColumn(name, F.col(name) + F.col("_ahead")).drop("_part", "_ahead"))


def _place(id_col: Column, size: Column) -> list[Column]:
    """A document's place in its source's queue; rows with equal places are interchangeable."""
    return [F.xxhash64(id_col, F.lit("mix")).alias("shuffle"), id_col.alias("doc_id"), size.alias("size")]


def queue_ends(docs: DataFrame, weights: Sequence[float], budget_share: float = 1.0, max_repeats: int = MAX_REPEATS,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Where each source's queue stops once the mix has reached its budget.

    Returns one row per source: ``source, source_size, target`` and ``last``, the
    pass and place of the last document taken (null if none is).
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(source_col).alias("source"), *_place(F.col(id_col), word_count(F.col(text_col)))).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_repeats).checkpoint()
    place = ["shuffle", "doc_id", "size"]
    queued = _running_total(rows.where("size > 0"), ["source"], place, "sent")
    queued = join_sources(queued, targets)
    finish = (F.col("pass") * F.col("source_size") + F.col("sent")) / F.col("target")
    copies = (queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .where("pass * source_size < target").select("source", "pass", *place, finish.alias("finish")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    mixed = _running_total(copies, [], ["finish", "source", "pass", *place], "total")
    last = mixed.where(F.col("total") - F.col("size") < F.lit(budget)).groupBy("source").agg(
        F.max(F.struct("pass", *place)).alias("last"))
    return targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select("t.*", "last")


def join_sources(docs: DataFrame, sources: DataFrame, source_col: str = "source") -> DataFrame:
    """Add a per-source table's other columns to ``docs``, moving only that table while it is small."""
    small = sources.select(F.col("source").alias("_source"), *[c for c in sources.columns if c != "source"])
    if sources.count() <= BROADCAST_SOURCES:
        small = F.broadcast(small)
    return docs.join(small, docs[source_col].eqNullSafe(small["_source"]), "left").drop("_source")


def mix_counts(docs: DataFrame, ends: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """Add ``mix``, a struct of each row's ``size``, ``source_size``, ``target`` and number of ``copies`` in the mix.

    Documents without words are never taken.  A null source is a source of its own.
    """
    ends = ends.select("source", F.struct("source_size", "target", "last").alias("_end"))
    size = word_count(F.col(text_col))
    last = F.col("_end.last")
    reached = F.struct(*_place(F.col(id_col), size)) <= F.struct(last["shuffle"].alias("shuffle"), last["doc_id"].alias("doc_id"), last["size"].alias("size"))
    copies = F.when(last.isNull() | (size == 0), 0).otherwise(last["pass"] + reached.cast("int"))
    return join_sources(docs, ends, source_col).withColumn("mix", F.struct(
        size.alias("size"), F.col("_end.source_size").alias("source_size"), F.col("_end.target").alias("target"),
        copies.alias("copies"))).drop("_end")


def mix_documents(docs: DataFrame, weights: Sequence[float], budget_share: float = 1.0, **columns: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns, one named ``mix`` included."""
    ends = queue_ends(docs, weights, budget_share, **columns).checkpoint()
    counted = mix_counts(docs.withColumnRenamed("mix", "_own_mix"), ends, **columns)
    taken = counted.withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies"))))
    return taken.select(*("_own_mix" if c == "mix" else c for c in docs.columns)).toDF(*docs.columns)
