"""Snapshot sync: scoped sold marks, padding-insensitive updates, idempotence, stream = repeated batch."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.plans import sync
from hearth.plans.sync import changed_listings, commit_sync, plan_sync, snapshot_sync
from hearth.sources.store import TableStore
from hearth.sources.tables import FEED_COLUMNS, LISTING_SCHEMA, PROMOTED

T1, T2 = dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 2, 5)
FEED_SCHEMA = "snapshot_id bigint, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)


def line(snapshot, file_name, no, key, price, status="ACT"):
    values = {c: None for c in FEED_COLUMNS}
    values.update(list_no=key, list_price=price, status=status, list_agent="AG1")
    return (snapshot, file_name, no, *[values[c] for c in FEED_COLUMNS])


def stored(i, key, price, status, source, updated=T1):
    data = {"ListingKey": key, "ListPrice": price, "ListingStatus": status}
    if source:
        data["_file_source"] = source
    promoted = {c: None for c in PROMOTED}
    promoted.update(listprice=price, listingstatus=status)
    return (i, key, *[promoted[c] for c in PROMOTED], data, None, updated)


@pytest.fixture(scope="module")
def scenario(spark):
    # Made-up snapshots and listings covering the reconciliation cases.
    rows = [
        line(1, "idx_sf.txt", 1, "A", "100"), line(1, "idx_sf.txt", 2, "B", "100"), line(1, "idx_sf.txt", 3, "C", "100"),
        line(1, "idx_mf.txt", 1, "D", "200"),
        line(2, "idx_sf.txt", 1, "A", " 100 "), line(2, "idx_sf.txt", 2, "B", "110"), line(2, "idx_sf.txt", 3, "H", "500"),
        line(2, "idx_sf.txt", 4, "", "900"), line(2, "idx_mf.txt", 1, "D", "200"), line(2, "idx_cc.txt", 1, "C", "100"),
    ]
    feed_rows = spark.createDataFrame(rows, FEED_SCHEMA)
    files = [(s, f, f"landing/{s}/{f}", T1 if s == 1 else T2, "ok", T1 if s == 1 else T2)
             for s, f in [(1, "idx_sf.txt"), (1, "idx_mf.txt"), (2, "idx_sf.txt"), (2, "idx_mf.txt"), (2, "idx_cc.txt")]]
    feed_files = spark.createDataFrame(files, "snapshot_id bigint, file_name string, file_path string, "
                                              "landed_at timestamp, outcome string, marker_at timestamp")
    table = spark.createDataFrame([
        stored(1, "A", "100", "ACT", "idx_sf.txt"), stored(2, "B", "100", "ACT", "idx_sf.txt"),
        stored(3, "C", "100", "ACT", "idx_sf.txt"), stored(4, "D", "200", "ACT", "idx_mf.txt"),
        stored(5, "E", "300", "ACT", "idx_sf.txt"), stored(6, "F", "300", "SOLD", "idx_sf.txt"),
        stored(7, "G", "300", "ACT", "idx_mf.txt"), stored(8, None, "1", "ACT", None),
        stored(9, "A", "100", "ACT", "idx_sf.txt", dt.datetime(2026, 1, 1)),
    ], LISTING_SCHEMA)
    return feed_rows, feed_files, table


def test_sync_scopes_changes(spark, scenario):
    feed_rows, feed_files, table = scenario
    result = plan_sync(table, feed_rows, feed_files, 2, 1, T2)
    ops = {r["listing_key"]: r["op"] for r in result.changes.collect()}
    # A: padding only; D: its file is unchanged; F: already sold; G: its file was not read
    assert ops == {"B": "update", "H": "create", "C": "update", "E": "mark_sold"}
    assert sorted(result.files_read) == ["idx_cc.txt", "idx_sf.txt"] and result.files_skipped == ["idx_mf.txt"]
    nxt = {r["id"]: r for r in result.table.collect()}
    assert nxt[5]["listingstatus"] == "SOLD" and nxt[5]["data"]["ListingStatus"] == "ACT"
    assert nxt[5]["data"]["auto_marked_sold"] == "true"
    assert nxt[2]["listprice"] == "110" and nxt[2]["updated_at"] == T2 and nxt[2]["id"] == 2
    assert nxt[10]["listing_key"] == "H" and nxt[10]["data"]["_file_source"] == "idx_sf.txt"
    assert nxt[8]["listing_key"] is None and nxt[8]["updated_at"] == T1
    assert len(nxt) == 10


def test_resync_changes_nothing(spark, scenario):
    feed_rows, feed_files, table = scenario
    first = plan_sync(table, feed_rows, feed_files, 2, None, T2)
    settled = spark.createDataFrame(first.table.collect(), LISTING_SCHEMA)
    again = plan_sync(settled, feed_rows, feed_files, 2, None, T2)
    assert again.changes.count() == 0


def test_unchanged_snapshot_reads_nothing(spark, scenario):
    feed_rows, feed_files, table = scenario
    result = plan_sync(table, feed_rows, feed_files, 2, 2, T2)
    assert result.lines_read == 0 and result.changes.count() == 0


def test_one_change_leaves_other_folders_untouched(spark, tmp_path):
    # Made-up snapshots: the second changes one price, the third also brings a new listing, the fourth nothing.
    prices = {1: {}, 2: {"K7": "150"}, 3: {"K7": "150", "NEW": "10"}, 4: {"K7": "150", "NEW": "10"}}
    keys = [f"K{i}" for i in range(60)]
    rows = [line(s, "idx_sf.txt", n, k, price) for s, changed in prices.items()
            for n, (k, price) in enumerate((dict.fromkeys(keys, "100") | changed).items())]
    feed_rows = spark.createDataFrame(rows, FEED_SCHEMA)
    feed_files = spark.createDataFrame([(s, "idx_sf.txt", f"landing/{s}", T1, "ok", T1) for s in prices],
                                       "snapshot_id bigint, file_name string, file_path string, landed_at timestamp, "
                                       "outcome string, marker_at timestamp")
    store = TableStore(spark, str(tmp_path))
    listings, folders = spark.createDataFrame([stored(1, None, "1", "ACT", None)], LISTING_SCHEMA), []
    for s in prices:
        commit_sync(spark, store, feed_files, plan_sync(listings, feed_rows, feed_files, s, None, T1), T1, 0.0)
        listings = store.read("listing_docs")
        assert listings.columns == LISTING_SCHEMA.fieldNames()
        assert {r["listing_key"]: r["listprice"] for r in listings.collect()} == {None: "1"} | dict.fromkeys(keys, "100") | prices[s]
        folders.append(set(store.commit_info()["tables"]["listing_docs"]))
    assert [len(b - a) for a, b in zip(folders, folders[1:])] == [1, 1, 0]
    ids = sorted(r["id"] for r in listings.collect())
    assert ids == list(range(1, 63))


def test_unchanged_listings_stay_in_the_tasks_that_read_them(spark, scenario, tmp_path, monkeypatch):
    monkeypatch.setattr(sync, "LEAST_FOLDERS", 1)
    feed_rows, feed_files, table = scenario
    store = TableStore(spark, str(tmp_path))
    store.publish(changed_listings(store, sync.SyncResult(1, table, None, T1, [], [], 0)))
    result = plan_sync(store.read("listing_docs"), feed_rows, feed_files, 2, 1, T2)
    part = changed_listings(store, result)["listing_docs"]
    changed = {r["id"] for r in result.table.collect() if r["updated_at"] == T2}
    assert {r["id"] for r in part.stored.collect()} == {r["id"] for r in table.collect()} - changed
    assert {r["id"] for r in part.rows.collect()} == changed
    assert "hashpartitioning" not in part.stored._jdf.queryExecution().executedPlan().toString()
    # Folders of many files are gathered again, with all their rows.
    monkeypatch.setattr(sync, "FOLDER_FILES", 0)
    part = changed_listings(store, result)["listing_docs"]
    assert part.stored is None and part.rows.count() == result.table.count()


def test_refuses_snapshot_without_marker(spark, smallest):
    with pytest.raises(ValueError):
        snapshot_sync(spark, smallest, snapshot=10_000)
