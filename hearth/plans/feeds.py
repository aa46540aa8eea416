"""Feed jobs over ``{root}/feed_rows.parquet`` and ``{root}/feed_files.parquet``.

Where a snapshot is not given, the newest snapshot with a completion marker is
used, and jobs that stamp rows use that snapshot's marker time as "now".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import feed_checks as FC
from hearth.operators import history as H
from hearth.operators import places
from hearth.sources import tables as TB
from hearth.sources.feeds import (delivered_files, keyed, last_line_per_key, marked_snapshots, marker_time,
                                  newest_marked_snapshot, previous_marked_snapshot, read_snapshot_files,
                                  snapshot_lines)
from hearth.session import checkpoint_root, new_work_dir
from hearth.sources.store import TableStore
from hearth.sources.tables import read_table


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, TB.FEED_ROWS), read_table(spark, root, TB.FEED_FILES)


def _snapshot(feed_files: DataFrame, snapshot: int | None) -> int:
    s = snapshot if snapshot is not None else newest_marked_snapshot(feed_files)
    if s is None:
        raise ValueError("no snapshot has a completion marker")
    return s


def feed_snapshot_read(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """All landed-ok lines of one snapshot as text, aligned by column, replays once."""
    rows, files = _feeds(spark, root)
    return FC.snapshot_text(snapshot_lines(rows, files, _snapshot(files, snapshot)))


def changed_feed_files(spark: SparkSession, root: str, snapshot: int | None = None,
                       previous: int | None = None) -> DataFrame:
    """Files of a snapshot whose content differs from the previous marked snapshot's file."""
    rows, files = _feeds(spark, root)
    s = _snapshot(files, snapshot)
    p = previous if previous is not None else previous_marked_snapshot(files, s)
    return FC.changed_files(rows, files, s, p)


def file_manifest_update(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of processed feed files after replaying every marked snapshot in order."""
    return FC.manifest_from_landings(read_table(spark, root, TB.FEED_FILES))


def feed_normalize(spark: SparkSession, root: str, snapshot: int | None = None, now=None,
                   state: str = "MA") -> DataFrame:
    """Canonical listing fields of every keyed line of a snapshot."""
    rows, files = _feeds(spark, root)
    s = _snapshot(files, snapshot)
    return FC.normalize_lines(snapshot_lines(rows, None, s), now or marker_time(files, s), state)


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Line and defect counts per landed file."""
    rows, files = _feeds(spark, root)
    return FC.validation_report(rows, files)


def feed_reject_rows(spark: SparkSession, root: str, snapshot: int | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """Quarantine the lines of a snapshot a loader must not apply, each with its first failing rule.

    The rejects are published as table ``feed_rejects`` (with the snapshot id)
    in a versioned store, and returned from there.
    """
    rows, files = _feeds(spark, root)
    s = _snapshot(files, snapshot)
    rejects = FC.reject_rows(snapshot_lines(rows, None, s))
    store = TableStore(spark, store_dir or new_work_dir(spark, "quarantine"))
    store.publish({"feed_rejects": rejects.withColumn("snapshot_id", F.lit(s).cast("long"))},
                  {"job": "feed_reject_rows", "snapshot_id": s})
    return store.read("feed_rejects").drop("snapshot_id")


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each snapshot may be synced."""
    return FC.completeness(read_table(spark, root, TB.FEED_FILES))


def dedup_first_seen(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """First line of every key of a snapshot."""
    rows, files = _feeds(spark, root)
    return FC.first_seen(snapshot_lines(rows, None, _snapshot(files, snapshot)))


def _marked_states(spark: SparkSession, root: str, *columns: str) -> tuple[DataFrame, list[int]]:
    rows, files = _feeds(spark, root)
    marked = sorted(r["snapshot_id"] for r in marked_snapshots(files).select("snapshot_id").collect())
    if not marked:
        raise ValueError("no snapshot has a completion marker")
    lines = rows.filter(F.col("snapshot_id").isin(marked))
    return H.snapshot_states(lines, columns), marked


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last appearance of every key across marked snapshots."""
    states, marked = _marked_states(spark, root, "status")
    return H.lifecycle(states, marked)


def listing_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Intervals of unchanged price and status per key."""
    states, marked = _marked_states(spark, root, "list_price", "status")
    return H.change_history(states, marked)


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes between consecutive appearances."""
    states, _ = _marked_states(spark, root, "list_price")
    return H.price_changes(states)


def days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Days on market of every listing in the newest marked snapshot, counted over its unbroken run."""
    states, _ = _marked_states(spark, root, "list_price", "status")
    return H.days_on_market(states, marked_snapshots(read_table(spark, root, TB.FEED_FILES)))


def _snapshot_states(spark: SparkSession, root: str, snapshot: int | None, *columns: str) -> DataFrame:
    rows, files = _feeds(spark, root)
    s = _snapshot(files, snapshot)
    return last_line_per_key(keyed(snapshot_lines(rows, None, s)), ["list_no"], columns)


def town_market_summary(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """Listing count and price range per town and category of a snapshot."""
    return H.town_market(_snapshot_states(spark, root, snapshot, "town_num", "list_price", "status"))


def price_quantiles_by_town(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """Approximate price quartiles per town for listings for sale."""
    return H.price_quantiles(_snapshot_states(spark, root, snapshot, "town_num", "list_price", "status"))


def town_inventory_flow(spark: SparkSession, root: str) -> DataFrame:
    """Listings per town and completed snapshot, with arrivals, returns, departures and sales since the one before."""
    states, marked = _marked_states(spark, root, "town_num", "status")
    return H.town_flow(states, marked)


def comparable_listings(spark: SparkSession, root: str, snapshot: int | None = None, n: int = 5,
                        within_km: float = 5.0) -> DataFrame:
    """Nearest comparable listings of every priced sale listing of a snapshot, for pricing advice."""
    checkpoint_root(spark)
    lines = _snapshot_states(spark, root, snapshot, "list_price", "square_feet", "status", "latitude", "longitude", "property_type")
    return places.comparable_listings(lines, n, within_km)


def contact_area_listings(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """Listings inside each contact's neighborhoods, marked new or cheaper since the snapshot before, for alert mails."""
    files = read_table(spark, root, TB.FEED_FILES)
    s = _snapshot(files, snapshot)
    p = previous_marked_snapshot(files, s)
    before = _snapshot_states(spark, root, p, "list_price") if p is not None else None
    return places.contact_area_listings(
        _snapshot_states(spark, root, s, "list_price", "status", "latitude", "longitude"), before, read_table(spark, root, TB.CRM_NEIGHBORHOODS),
        read_table(spark, root, TB.CRM_LINKS), read_table(spark, root, TB.CRM_CONTACTS))


LANDING_SCHEMA = ("snapshot_id bigint, file_name string, file_path string, landed_at timestamp, "
                  "outcome string, marker_at timestamp")


def land_snapshot_folder(spark: SparkSession, folder: str, snapshot_id: int, store: TableStore, landed_at,
                         complete: bool = True) -> int:
    """Land the feed files of one snapshot folder into the store's ``feed_rows`` and ``feed_files``.

    Lines landed earlier are not written again.  An empty file is recorded as a
    failed landing.  With ``complete`` the landing rows carry the completion
    marker, which makes the snapshot eligible for sync.  Returns the published version.
    """
    landings = [(snapshot_id, name, path, landed_at, "ok" if size else "failed", landed_at if complete else None)
                for name, (path, size) in delivered_files(spark, folder).items()]
    return store.publish({}, {"job": "land_snapshot", "snapshot_id": snapshot_id},
                         append={TB.FEED_ROWS: read_snapshot_files(spark, folder, snapshot_id),
                                 TB.FEED_FILES: spark.createDataFrame(landings, LANDING_SCHEMA)})
