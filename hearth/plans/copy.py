"""Copy the listing and CRM tables to another store, idempotently.

Each target table is created when missing; only source rows whose key is not
already in the target are appended (an anti-join on the key), so a rerun adds
nothing.  Map columns are stored as JSON text, as a relational target expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import new_work_dir
from hearth.sources import tables as TB
from hearth.sources.tables import read_table

# Tables copied and the key that identifies a row in each.
COPY_KEYS = {
    TB.LISTING_TABLE: ["id"],
    TB.CRM_CONTACTS: ["id"],
    TB.CRM_NEIGHBORHOODS: ["id"],
    TB.CRM_LINKS: ["contact_id", "neighborhood_id"],
    TB.CRM_TIMELINE: ["id"],
    TB.CRM_TASKS: ["id"],
}


def as_relational(df: DataFrame) -> DataFrame:
    """Nested values (maps, arrays, structs) as JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def copy_table(spark: SparkSession, source: DataFrame, target_path: str, keys: list[str]) -> tuple[int, int]:
    """Append source rows missing from the target (creating it); returns (copied, target rows)."""
    new, before = as_relational(source), 0
    if _exists(spark, target_path):
        existing = spark.read.parquet(target_path)
        new, before = new.join(existing.select(*keys).distinct(), keys, "left_anti"), existing.count()
    copied = Observation()  # rows are counted as they are written
    new.observe(copied, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target_path)
    return copied.get["rows"], before + copied.get["rows"]


def copy_tables(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Copy every listing and CRM table under ``root`` to ``target``; one report row per table."""
    report = []
    for name, keys in COPY_KEYS.items():
        copied, total = copy_table(spark, read_table(spark, root, name), f"{target.rstrip('/')}/{name}", keys)
        report.append((name, copied, total))
    return spark.createDataFrame(report, "table_name string, copied bigint, target_rows bigint")


def table_copy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy to ``target`` (default: a new, empty store under the shared checkpoint folder)."""
    return copy_tables(spark, root, target or new_work_dir(spark, "copy"))
