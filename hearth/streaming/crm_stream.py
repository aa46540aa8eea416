"""Continuous CRM: apply change requests as they arrive, in seq order, exactly once.

``crm_requests`` is read as a file stream.  Each micro-batch keeps only
requests whose ``seq`` is above the last applied one, applies them with the
batch rules against the current tables, and publishes the tables that change, the
request outcomes and its progress in one commit.  The progress is the last ``seq`` and
the last id given per table, so new rows get the ids they would get in one
batch.  A restart from the checkpoint re-reads at most the micro-batch that was
in flight, whose requests are then skipped by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.crm import STORE_NAMES, apply_batch, as_of, current_crm, outcome_counts
from hearth.plans.sync import open_store
from hearth.sources import tables as TB
from hearth.sources.store import TableStore
from hearth.sources.tables import read_table, stream_path

STREAM = "crm_stream"
OUTCOME_SCHEMA = "seq bigint, target string, op string, accepted boolean, reason string"


def apply_new_requests(spark: SparkSession, root: str, store: TableStore, batch: DataFrame, now=None) -> int:
    """Apply the requests of one micro-batch newer than the last applied seq; returns how many."""
    done = store.progress(STREAM)
    fresh = batch.filter(F.col("seq") > done["seq"]) if done else batch
    stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m")).first()
    if not stats["n"]:
        return 0
    current = current_crm(spark, root, store)
    tables, checked, last_ids = apply_batch(current, fresh, now or as_of(fresh), done.get("last_ids"))
    store.publish({STORE_NAMES[k]: v for k, v in tables.items() if v is not current[k]}, {"job": STREAM},
                  append={"request_outcomes": checked.select("seq", "target", "op", "accepted", "reason")},
                  progress={STREAM: {"seq": stats["m"], "last_ids": last_ids}})
    return stats["n"]


def start_crm_stream(spark: SparkSession, root: str, store: TableStore, checkpoint: str, now=None,
                     available_now: bool = True, interval: str = "1 minute"):
    """Start the request stream; returns the StreamingQuery."""
    schema = read_table(spark, root, TB.CRM_REQUESTS).schema
    requests = spark.readStream.schema(schema).parquet(stream_path(spark, root, TB.CRM_REQUESTS))

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        apply_new_requests(spark, root, store, batch, now)

    writer = requests.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def crm_change_stream(spark: SparkSession, root: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Drain the request stream once and report accepted and rejected requests per (target, op)."""
    store = open_store(spark, store_dir, "crm-stream")
    query = start_crm_stream(spark, root, store, f"{store.root}/_checkpoint", now)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return outcome_counts(store.read("request_outcomes", schema=spark.createDataFrame([], OUTCOME_SCHEMA).schema))
