"""Dense, ordered id allocation without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequential_ids(df: DataFrame, order: Sequence[Column | str], base: Column | int,
                   id_col: str = "id") -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ``order``, as a distributed sort.

    The frame is range-partitioned by the global sort, so each sorted partition
    holds one contiguous run of ranks.  One small job counts rows per partition
    (one row per partition reaches the driver); every row's id is then its
    partition's offset plus its index inside the partition.  The sorted frame is
    checkpointed first so both passes see the same partitions.
    """
    ranked = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = ranked.groupBy(part.alias("p")).count().orderBy("p").collect()
    offsets, running = [], 0
    for row in counts:
        offsets += [F.lit(row["p"]), F.lit(running)]
        running += row["count"]
    base_col = base if isinstance(base, Column) else F.lit(base)
    if not offsets:
        return ranked.drop("_pos").withColumn(id_col, F.lit(None).cast("long"))
    offset = F.create_map(*offsets)[part]
    row_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranked.withColumn(id_col, (base_col + offset + row_in_part + 1).cast("long")).drop("_pos")
