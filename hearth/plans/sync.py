"""Jobs that write the next listing table version: syncs, upserts, sold marks, clean-ups.

Each job reads the stored tables under ``root``, computes the next state with
the operators, publishes it (with the manifest and run log where they change)
to a versioned store, and returns its report read back from the published
version.  The store lives in ``store_dir`` or, by default, in a new folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import payload as P
from hearth.operators import dedup as D
from hearth.operators import sync as S
from hearth.operators.feed_checks import changed_files
from hearth.session import new_work_dir
from hearth.sources import tables as TB
from hearth.sources.feeds import (FILE_ORDER, keyed, last_line_per_key, first_line_per_key, marker_time,
                                  newest_marked_snapshot, previous_marked_snapshot, snapshot_lines)
from hearth.sources.store import Dealt, TableStore
from hearth.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, listing_table, read_table

APPLIED = "snapshot_sync"
DEFAULT_SAMPLE_PREFIXES = ("MA", "TEST")
LEAST_FOLDERS = 8  # that synced listings are dealt into by key
FOLDER_ROWS = 500_000  # listings for which there is one more folder
FOLDER_FILES = 16  # files a folder above which its rows are gathered into few files again
SENT_KEYS = 2_000_000  # changed keys up to this number are sent to every task, so that unchanged listings are not shuffled

MANIFEST_SCHEMA = "file_name string, snapshot_id bigint, processed_at timestamp, file_path string"
RUNS_SCHEMA = ("run_id bigint, started_at timestamp, duration double, status string, error string, "
               "trigger string, snapshot_id bigint, created bigint, updated bigint, marked_sold bigint")


def open_store(spark: SparkSession, store_dir: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_dir or new_work_dir(spark, purpose))


def current_listings(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """The store's newest listing table, or the table under ``root`` before the first publish."""
    if store.has(TB.LISTING_TABLE):
        return store.read(TB.LISTING_TABLE).select(*LISTING_COLUMNS)
    return listing_table(spark, root)


def _batch(spark: SparkSession, root: str, snapshot: int | None, first: bool = False, columns: tuple[str, ...] | None = None):
    rows, files = read_table(spark, root, TB.FEED_ROWS), read_table(spark, root, TB.FEED_FILES)
    s = snapshot if snapshot is not None else newest_marked_snapshot(files)
    lines = keyed(snapshot_lines(rows, None, s))
    pick = first_line_per_key if first else last_line_per_key
    return pick(lines, ["list_no"], columns), files, s


def snapshot_diff(spark: SparkSession, root: str, snapshot: int | None = None,
                  compare: tuple[str, ...] = ("price", "status")) -> DataFrame:
    """Every key of a snapshot or the table classified create, update, mark_sold or unchanged."""
    incoming, _, _ = _batch(spark, root, snapshot, columns=("list_price", "status", "file_name"))
    return S.diff_snapshot(incoming, listing_table(spark, root), compare)


def _publish_listings(spark: SparkSession, store: TableStore, table: DataFrame, info: dict) -> DataFrame:
    store.publish({TB.LISTING_TABLE: table}, info)
    return store.read(TB.LISTING_TABLE)


def listing_upsert(spark: SparkSession, root: str, snapshot: int | None = None, now=None,
                   store_dir: str | None = None) -> DataFrame:
    """Insert new documents of a snapshot and replace existing keys, keeping ids."""
    incoming, files, s = _batch(spark, root, snapshot)
    now = now or marker_time(files, s)
    docs = S.feed_documents(incoming, now, "nested")
    table = S.upsert_listings(listing_table(spark, root), docs, now, "all")
    out = _publish_listings(spark, open_store(spark, store_dir, "upsert"), table, {"job": "listing_upsert"})
    return out.select("id", "listing_key", "listingstatus", "listprice", "updated_at")


def listing_update_matched(spark: SparkSession, root: str, snapshot: int | None = None, now=None,
                           store_dir: str | None = None) -> DataFrame:
    """Overwrite matched listings from a snapshot, keeping identifiers and coordinates."""
    incoming, files, s = _batch(spark, root, snapshot)
    now = now or marker_time(files, s)
    docs = S.feed_documents(incoming, now, "nested")
    table = S.update_listings(listing_table(spark, root), docs, now)
    out = _publish_listings(spark, open_store(spark, store_dir, "update"), table, {"job": "listing_update_matched"})
    return out.select("id", "listing_key", "listingid", "listprice", "listingstatus", "latitude", "updated_at")


def payload_upsert(spark: SparkSession, root: str, snapshot: int | None = None, now=None,
                   store_dir: str | None = None) -> DataFrame:
    """Write only key, payload and time for a snapshot's documents."""
    incoming, files, s = _batch(spark, root, snapshot)
    now = now or marker_time(files, s)
    docs = S.feed_documents(incoming, now, "nested")
    table = S.upsert_listings(listing_table(spark, root), docs, now, "payload")
    out = _publish_listings(spark, open_store(spark, store_dir, "payload"), table, {"job": "payload_upsert"})
    return out.select("id", "listing_key", P.data("ListPrice").alias("payload_price"), "listprice", "updated_at")


def listing_mark_sold(spark: SparkSession, root: str, keys: DataFrame | None = None, now=None,
                      store_dir: str | None = None) -> DataFrame:
    """Soft-delete listings; by default those absent from the newest marked snapshot."""
    listings = listing_table(spark, root)
    rows, files = read_table(spark, root, TB.FEED_ROWS), read_table(spark, root, TB.FEED_FILES)
    s = newest_marked_snapshot(files)
    now = now or marker_time(files, s)
    if keys is None:
        present = keyed(snapshot_lines(rows, None, s)).select(F.col("list_no").alias("listing_key")).distinct()
        keys = (listings.select("listing_key").filter(F.col("listing_key").isNotNull()).distinct()
                .join(present, "listing_key", "left_anti"))
    table = S.mark_sold(listings, keys, now)
    out = _publish_listings(spark, open_store(spark, store_dir, "sold"), table, {"job": "listing_mark_sold"})
    return out.select("id", "listing_key", "listingstatus", P.data("marked_sold_at").alias("marked_sold_at"),
                      "updated_at")


def bulk_load(spark: SparkSession, root: str, snapshot: int | None = None, now=None, force: bool = False,
              sample_prefixes: tuple[str, ...] = DEFAULT_SAMPLE_PREFIXES, store_dir: str | None = None) -> DataFrame:
    """Initial flat-layout load of a snapshot, skipped while real listings exist unless forced."""
    listings = listing_table(spark, root)
    real = F.lit(True)
    for p in sample_prefixes:
        real = real & ~F.col("listing_key").startswith(p)
    has_real = not listings.filter(F.coalesce(real, F.lit(False))).isEmpty()
    store = open_store(spark, store_dir, "bulk")
    if has_real and not force:
        table = listings
    else:
        incoming, files, s = _batch(spark, root, snapshot, first=True)
        now = now or marker_time(files, s)
        docs = S.feed_documents(incoming, now, "flat")
        table = S.upsert_listings(listings, docs, now, "all")
    out = _publish_listings(spark, store, table, {"job": "bulk_load", "skipped": has_real and not force})
    return out.select("id", "listing_key", "listingstatus", "listprice", "updated_at")


def promote_payload_columns(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Refill the promoted columns from the payload and publish the table."""
    table = S.promote_columns(listing_table(spark, root))
    out = _publish_listings(spark, open_store(spark, store_dir, "promote"), table, {"job": "promote"})
    return out.select("id", *TB.PROMOTED)


# -- de-duplication jobs -----------------------------------------------------
def _dedup_job(spark, root, store_dir, purpose, rule) -> DataFrame:
    table = rule(listing_table(spark, root))
    out = _publish_listings(spark, open_store(spark, store_dir, purpose), table, {"job": purpose})
    return out.select("id", "listing_key", "updated_at")


def dedup_highest_id(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Keep the highest id per key (NULL keys one group) and publish."""
    return _dedup_job(spark, root, store_dir, "dedup-id", D.dedup_max_id)


def dedup_latest_update(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Keep one newest row per key (NULL keys one group) and publish."""
    return _dedup_job(spark, root, store_dir, "dedup-latest", D.dedup_latest)


def dedup_latest_keep_ties(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Drop only rows strictly older than their key's newest row."""
    return _dedup_job(spark, root, store_dir, "dedup-ties", D.dedup_latest_with_ties)


@dataclass
class CleanupReport:
    census_before: dict
    rows_removed: int
    version: int


def listing_dedup_cleanup(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Census duplicates, keep the newest row per key, verify uniqueness, publish."""
    result, _ = run_dedup_cleanup(spark, root, store_dir)
    return result


def run_dedup_cleanup(spark: SparkSession, root: str, store_dir: str | None = None):
    listings = listing_table(spark, root)
    census = D.duplicate_summary(listings).first().asDict()
    survivors = D.dedup_latest(listings, null_keys_survive=True)
    store = open_store(spark, store_dir, "cleanup")
    staged = store.stage(TB.LISTING_TABLE, survivors)
    D.assert_unique(staged.rows)
    removed = census["total_rows"] - staged.rows.count()
    version = store.publish({TB.LISTING_TABLE: staged}, {"job": "dedup_cleanup", "census": census,
                                                         "rows_removed": removed})
    out = store.read(TB.LISTING_TABLE).select("id", "listing_key", "updated_at")
    return out, CleanupReport(census, removed, version)


# -- snapshot sync -----------------------------------------------------------
@dataclass
class SyncResult:
    """What a snapshot changes in ``listings``; ``actions`` has one row per affected key with its new document."""

    snapshot_id: int
    listings: DataFrame
    actions: DataFrame | None
    now: datetime
    files_read: list
    files_skipped: list
    lines_read: int

    @property
    def changes(self) -> DataFrame:
        if self.actions is None:
            return self.listings.sparkSession.createDataFrame([], "listing_key string, op string")
        return self.actions.select("listing_key", "op")

    @cached_property
    def counts(self) -> dict[str, int]:
        """Number of changed keys by op."""
        return {r["op"]: r["count"] for r in self.changes.groupBy("op").count().collect()}

    @property
    def table(self) -> DataFrame:
        """The whole next listing table."""
        return self.listings if self.actions is None else S.apply_sync(self.listings, self.actions, self.now)


def plan_sync(listings: DataFrame, feed_rows: DataFrame, feed_files: DataFrame, snapshot: int,
              previous: int | None, now) -> SyncResult:
    """Change set of one marked snapshot (nothing is published here).

    Files unchanged since ``previous`` are skipped; keys missing from the feed
    are sold only when their own source file was read.  The file comparison is
    at most eight rows and is brought to the driver to decide the scope.
    """
    lines_s = snapshot_lines(feed_rows, feed_files, snapshot)
    per_file = changed_files(feed_rows, feed_files, snapshot, previous).collect()
    read = [r["file_name"] for r in per_file if r["changed"]]
    skipped = [r["file_name"] for r in per_file if not r["changed"]]
    with_lines = [r["file_name"] for r in per_file if r["changed"] and r["lines"] > 0]
    lines_read = sum(r["lines"] for r in per_file if r["changed"])
    spark = listings.sparkSession
    if lines_read == 0:
        return SyncResult(snapshot, listings, None, now, read, skipped, 0)
    incoming = last_line_per_key(keyed(lines_s.filter(F.col("file_name").isin(read))), ["list_no"])
    read_df = spark.createDataFrame([(f,) for f in with_lines], "file_name string")
    all_read = set(FILE_ORDER) <= set(read)
    changes = S.sync_changes(incoming, listings, read_df, all_read)
    docs = S.feed_documents(incoming, now, "nested")
    # the change set (one row per affected key, with its new document) feeds the
    # id allocation, the table rewrite, the report and the counts: write it once
    # to the shared checkpoint folder instead of recomputing the join each time
    actions = (changes.join(docs.select("listing_key", "data", "raw"), "listing_key", "left")
               .checkpoint(eager=True))
    return SyncResult(snapshot, listings, actions, now, read, skipped, lines_read)


def changed_listings(store: TableStore, result: SyncResult) -> dict[str, Dealt]:
    """The listing table's part of a commit: the folders with changed keys, or all of them the first time.

    At most one number per folder comes to the driver.
    """
    folders = store.folders(TB.LISTING_TABLE)
    if not folders:
        folders = LEAST_FOLDERS + result.listings.count() // FOLDER_ROWS
        return {TB.LISTING_TABLE: Dealt(result.table, S.key_folder(folders), folders)}
    if result.actions is None:
        return {}
    id_unused = F.lit(None).cast("long").alias("id")  # every changed row has a key
    touched = result.actions.select("listing_key", id_unused).select(S.key_folder(folders).alias("folder")).distinct()
    numbers = sorted(r["folder"] for r in touched.collect())
    if not numbers:
        return {}
    rows, unchanged = store.read_folders(TB.LISTING_TABLE, numbers, LISTING_SCHEMA), None
    if sum(result.counts.values()) <= SENT_KEYS and len(rows.inputFiles()) <= FOLDER_FILES * len(numbers):
        rows, unchanged = S.part_by_change(rows, result.actions)
    rows = S.apply_sync(rows, result.actions, result.now, S.next_ids_base(result.listings))
    return {TB.LISTING_TABLE: Dealt(rows, S.key_folder(folders), folders, numbers, unchanged)}


def manifest_after(store: TableStore, feed_files: DataFrame, snapshot: int, read: list, now) -> DataFrame:
    """Manifest with the files read in this run recorded under their names."""
    spark = feed_files.sparkSession
    old = store.read("file_manifest", schema=spark.createDataFrame([], MANIFEST_SCHEMA).schema)
    landed = (feed_files.filter((F.col("snapshot_id") == snapshot) & (F.col("outcome") == "ok")
                                & F.col("file_name").isin(read))
              .groupBy("file_name").agg(F.max_by("file_path", "landed_at").alias("file_path")))
    new = landed.select("file_name", F.lit(snapshot).cast("long").alias("snapshot_id"),
                        F.lit(now).cast("timestamp").alias("processed_at"), "file_path")
    return old.join(new.select("file_name"), "file_name", "left_anti").unionByName(new)


def run_log(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every attempt logged in the store so far, successful or not."""
    return store.read(TB.SYNC_RUNS, schema=spark.createDataFrame([], RUNS_SCHEMA).schema)


def with_run(spark: SparkSession, store: TableStore, started_at, started: float, error: str | None, trigger: str,
             snapshot: int | None, counts: dict) -> DataFrame:
    """The store's run log with one more attempt; it failed if ``error`` is given."""
    log = run_log(spark, store)
    run_id = (log.agg(F.max("run_id").alias("m")).first()["m"] or 0) + 1
    record = (run_id, started_at, float(time.time() - started), "failed" if error else "success", error, trigger,
              snapshot, counts.get("create", 0), counts.get("update", 0), counts.get("mark_sold", 0))
    return log.unionByName(spark.createDataFrame([record], RUNS_SCHEMA))


def commit_sync(spark: SparkSession, store: TableStore, feed_files: DataFrame, result: SyncResult, now,
                started: float, trigger: str = "scheduled", extra_tables: dict | None = None) -> int:
    """Publish changed listings, change set, manifest, run record and the snapshot reached together."""
    counts = result.counts
    tables = {
        **changed_listings(store, result),
        "sync_changes": result.changes,
        "file_manifest": manifest_after(store, feed_files, result.snapshot_id, result.files_read, now),
        TB.SYNC_RUNS: with_run(spark, store, now, started, None, trigger, result.snapshot_id, counts),
    }
    tables.update(extra_tables or {})
    info = {"snapshot_id": result.snapshot_id, "files_read": result.files_read,
            "files_skipped": result.files_skipped, "lines_read": result.lines_read, "ops": counts}
    return store.publish(tables, info, progress={APPLIED: {"snapshot_id": result.snapshot_id}})


def last_applied(store: TableStore) -> int | None:
    """The snapshot that the store's listing table was last synced with; failed syncs and other jobs leave it as it is."""
    return store.progress(APPLIED).get("snapshot_id")


def snapshot_sync(spark: SparkSession, root: str, snapshot: int | None = None, previous: int | None = None,
                  now=None, store_dir: str | None = None) -> DataFrame:
    """Reconcile one completed snapshot with the listing table and publish the result in one commit.

    A failed attempt leaves the listing table as it was, is added to the run log
    with its error, and raises that error.
    """
    started = time.time()
    rows, files = read_table(spark, root, TB.FEED_ROWS), read_table(spark, root, TB.FEED_FILES)
    s = snapshot if snapshot is not None else newest_marked_snapshot(files)
    store = open_store(spark, store_dir, "sync")
    marker = marker_time(files, s) if s is not None else None
    try:
        if marker is None:
            raise ValueError(f"snapshot {s} has no completion marker")
        p = previous if previous is not None else previous_marked_snapshot(files, s)
        result = plan_sync(current_listings(spark, root, store), rows, files, s, p, now or marker)
        commit_sync(spark, store, files, result, now or marker, started)
    except Exception as error:
        began = now or marker or datetime.fromtimestamp(started, timezone.utc)
        reason = f"{type(error).__name__}: {error}"
        store.publish({TB.SYNC_RUNS: with_run(spark, store, began, started, reason, "scheduled", s, {})},
                      {"job": "failed_sync", "snapshot_id": s})
        raise
    return store.read("sync_changes")


def sync_run_log(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Try to sync every landed snapshot in order and return each attempt with its real outcome.

    Each attempt works on the table the last successful one left; a failed one
    does not stop the next.  The store's run log starts with the runs of ``root``,
    so ``sync_run_stats`` over the store counts earlier and new attempts alike.
    """
    store = open_store(spark, store_dir, "sync-log")
    if not store.has(TB.SYNC_RUNS):
        earlier = read_table(spark, root, TB.SYNC_RUNS)
        store.publish({TB.SYNC_RUNS: run_log(spark, store).unionByName(earlier, allowMissingColumns=True)},
                      {"job": "sync_run_log"})
    before = run_log(spark, store).agg(F.max("run_id").alias("m")).first()["m"] or 0
    landed = read_table(spark, root, TB.FEED_FILES).select("snapshot_id").distinct().orderBy("snapshot_id").collect()
    for row in landed:  # one attempt per delivery of the feed, each a distributed job
        try:
            snapshot_sync(spark, root, row["snapshot_id"], store_dir=store.root)
        except Exception as error:
            logging.getLogger(__name__).warning("snapshot %s was not synced: %s", row["snapshot_id"], error)
    return run_log(spark, store).filter(F.col("run_id") > before).select(
        "snapshot_id", "status", "error", "created", "updated", "marked_sold")
