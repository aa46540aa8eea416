"""Feed snapshots: landed files, completion markers and the lines of each file.

A snapshot is the whole live inventory, delivered as up to eight pipe-delimited
files (one per property type).  ``feed_rows`` holds one row per landed line and
``feed_files`` one row per landing, with the snapshot's completion marker time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import nonempty
from hearth.sources.feed_text import read_feed_files
from hearth.sources.tables import FEED_COLUMNS

# Feed files of a snapshot, in the order a loader reads them.
FILE_ORDER = ["idx_sf.txt", "idx_mf.txt", "idx_cc.txt", "idx_rn.txt",
              "idx_bu.txt", "idx_ld.txt", "idx_ci.txt", "idx_mh.txt"]

LINE_KEY = ["snapshot_id", "file_name", "line_no"]


def file_rank(file_name: Column) -> Column:
    """Position of a file in the read order (1-8); unknown names sort after all of them."""
    pos = F.array_position(F.array(*[F.lit(f) for f in FILE_ORDER]), file_name)
    return F.when(pos > 0, pos).otherwise(F.lit(len(FILE_ORDER) + 1))


def marked_snapshots(feed_files: DataFrame) -> DataFrame:
    """One row per snapshot with a completion marker: snapshot_id, marker_at."""
    return (feed_files.filter(F.col("marker_at").isNotNull())
            .groupBy("snapshot_id").agg(F.max("marker_at").alias("marker_at")))


def newest_marked_snapshot(feed_files: DataFrame) -> int | None:
    """Id of the newest snapshot whose completion marker has landed."""
    row = marked_snapshots(feed_files).agg(F.max("snapshot_id").alias("s")).first()
    return row["s"] if row else None


def previous_marked_snapshot(feed_files: DataFrame, snapshot: int) -> int | None:
    """The newest marked snapshot before ``snapshot``."""
    row = (marked_snapshots(feed_files).filter(F.col("snapshot_id") < snapshot)
           .agg(F.max("snapshot_id").alias("s")).first())
    return row["s"] if row else None


def marker_time(feed_files: DataFrame, snapshot: int):
    """When the snapshot's completion marker landed (None while incomplete)."""
    row = (feed_files.filter((F.col("snapshot_id") == snapshot) & F.col("marker_at").isNotNull())
           .agg(F.max("marker_at").alias("m")).first())
    return row["m"] if row else None


def ok_files(feed_files: DataFrame, snapshot: int | None = None) -> DataFrame:
    """Distinct (snapshot_id, file_name) that landed with outcome ok."""
    files = feed_files.filter(F.col("outcome") == "ok")
    if snapshot is not None:
        files = files.filter(F.col("snapshot_id") == snapshot)
    return files.select("snapshot_id", "file_name").distinct()


def snapshot_lines(feed_rows: DataFrame, feed_files: DataFrame | None, snapshot: int) -> DataFrame:
    """Lines of one snapshot, restricted to files that landed ok when ``feed_files`` is given.

    The file list is per-file metadata (at most eight rows per snapshot), so it
    is broadcast; the snapshot filter reaches the Parquet scan.
    """
    lines = feed_rows.filter(F.col("snapshot_id") == snapshot)
    if feed_files is not None:
        lines = lines.join(F.broadcast(ok_files(feed_files, snapshot)), ["snapshot_id", "file_name"], "left_semi")
    return lines


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep each (snapshot, file, line) once.

    A re-landed file repeats its lines exactly; should two landings disagree on
    a line, the largest content wins, so the choice does not depend on scan order.
    """
    rest = [c for c in lines.columns if c not in LINE_KEY]
    return lines.groupBy(*LINE_KEY).agg(F.max(F.struct(*rest)).alias("_l")).select(*LINE_KEY, "_l.*")


def keyed(lines: DataFrame) -> DataFrame:
    """Lines whose listing key is neither NULL nor empty."""
    return lines.filter(nonempty(F.col("list_no")))


def _pick_line(lines: DataFrame, keys: list[str], columns: Sequence[str] | None, last: bool) -> DataFrame:
    # One aggregate per key with map-side combine: a key that fills a third of
    # the lines is folded before the shuffle instead of landing in one task.
    kept = [c for c in lines.columns if columns is None or c in keys or c in columns]
    # file order, line order, then the content itself: conflicting copies of a line resolve the same way
    content = sorted((c for c in kept if c not in keys and c != "line_no"), key=lambda c: c not in FEED_COLUMNS)
    line = F.struct(file_rank(F.col("file_name")).alias("_file"), "line_no", *content)
    picked = lines.groupBy(*keys).agg((F.max if last else F.min)(line).alias("_line"))
    return picked.select(*[c if c in keys else f"_line.{c}" for c in kept])


def last_line_per_key(lines: DataFrame, keys: list[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the last line in file order (SF..MH) then line order.

    ``columns`` names those that are used besides the keys; no others are read or shuffled.
    """
    return _pick_line(lines, keys or ["snapshot_id", "list_no"], columns, last=True)


def first_line_per_key(lines: DataFrame, keys: list[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the first line in file order (SF..MH) then line order; ``columns`` as for the last line."""
    return _pick_line(lines, keys or ["snapshot_id", "list_no"], columns, last=False)


def delivered_files(spark: SparkSession, folder: str) -> dict[str, tuple[str, int]]:
    """Path and size of each feed file in a delivered folder, in the order a loader reads them."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = {name: jvm.org.apache.hadoop.fs.Path(base, name) for name in FILE_ORDER}
    return {name: (path.toString(), fs.getFileStatus(path).getLen()) for name, path in paths.items() if fs.exists(path)}


def read_snapshot_files(spark: SparkSession, folder: str, snapshot_id: int) -> DataFrame:
    """All feed files of one landed snapshot folder, aligned by column name; missing and empty files are skipped."""
    paths = [path for path, size in delivered_files(spark, folder).values() if size]
    if not paths:
        names = ", ".join(f"{c} string" for c in FEED_COLUMNS)
        return spark.createDataFrame([], f"snapshot_id bigint, file_name string, line_no bigint, {names}")
    return read_feed_files(spark, paths).select(F.lit(snapshot_id).cast("long").alias("snapshot_id"), "file_name", "line_no", *FEED_COLUMNS)
