"""Ordering helpers shared by the operators: sort keys, top-k with ranks, distributed ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.ids import sequential_ids


def newest_first() -> list[Column]:
    """Sort keys: newest update first, a NULL time before all others."""
    return [F.col("updated_at").desc_nulls_first()]


# Above this many rows a ranked result is numbered with a distributed sort
# instead of a top-k followed by a window over the collected head.
TOP_K_LIMIT = 100_000


def top_ranked(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank",
               rank_type: str = "int") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``n``), so only ``n`` rows per task move; the rank is then numbered over
    those ``n`` rows.  Large ``n`` falls back to a distributed sort.
    """
    if n > TOP_K_LIMIT:
        ranked = sequential_ids(df, order, 0, rank_col)
        return ranked.filter(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast(rank_type))
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def all_ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
               rank_type: str = "int") -> DataFrame:
    """Every row with its 1-based rank in ``order``, without a single-partition window."""
    ranked = sequential_ids(df, order, 0, rank_col)
    return ranked.withColumn(rank_col, F.col(rank_col).cast(rank_type))


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         position_col: str = "position") -> DataFrame:
    """Rows at positions ``offset+1 .. offset+limit`` of ``order`` (positions from 1)."""
    head = top_ranked(df, order, offset + limit, position_col, "long")
    return head.filter(F.col(position_col) > offset)
