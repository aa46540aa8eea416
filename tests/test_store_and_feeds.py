"""Versioned publishing, and reading landed pipe-delimited feed files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from hearth.sources.feeds import read_snapshot_files
from hearth.sources.store import TableStore


def test_store_publishes_versions_atomically(spark):
    root = tempfile.mkdtemp(prefix="hearth-store-test-")
    store = TableStore(spark, root)
    assert store.version() == 0
    with pytest.raises(KeyError):
        store.read("t")
    assert store.read("t", schema=spark.range(1).schema).count() == 0
    store.publish({"t": spark.range(3), "u": spark.range(1)}, {"note": "first"})
    store.publish({"t": spark.range(5)}, {"note": "second"})
    assert store.version() == 2
    assert store.read("t").count() == 5
    assert store.read("u").count() == 1  # carried over from version 1
    assert store.commit_info()["info"]["note"] == "second"
    assert store.commit_info(1)["info"]["note"] == "first"


def test_feed_files_align_by_header_name(spark):
    folder = Path(tempfile.mkdtemp(prefix="hearth-feed-test-"))
    # Made-up feed lines for the test: reordered headers, a quoted pipe and newline, a short line.
    (folder / "idx_sf.txt").write_text(
        'LIST_NO|LIST_PRICE|STATUS|REMARKS\n'
        '70000001| 450000 |ACT|"Sunny | bright\nkitchen"\n'
        '70000002|1,250,000|act\n', encoding="utf-8")
    (folder / "idx_mf.txt").write_text('STATUS|LIST_NO|ZIP_CODE\nNEW|70000003|01760\n', encoding="utf-8")
    (folder / "idx_cc.txt").write_text("", encoding="utf-8")  # a failed download: empty file
    rows = {r["list_no"]: r for r in read_snapshot_files(spark, str(folder), 7).collect()}
    assert set(rows) == {"70000001", "70000002", "70000003"}
    assert rows["70000001"]["remarks"] == "Sunny | bright\nkitchen"
    assert rows["70000001"]["list_price"] == " 450000 "
    assert rows["70000002"]["remarks"] is None and rows["70000002"]["status"] == "act"
    assert rows["70000003"]["status"] == "NEW" and rows["70000003"]["zip_code"] == "01760"
    assert rows["70000003"]["file_name"] == "idx_mf.txt" and rows["70000003"]["snapshot_id"] == 7


def test_missing_snapshot_folder_reads_empty(spark):
    folder = tempfile.mkdtemp(prefix="hearth-feed-empty-")
    assert read_snapshot_files(spark, folder, 1).count() == 0


def test_long_rows_and_bad_bytes(spark):
    folder = Path(tempfile.mkdtemp(prefix="hearth-feed-odd-"))
    # Made-up feed bytes for the test: an extra cell and an undecodable byte.
    (folder / "idx_sf.txt").write_bytes(b"LIST_NO|STATUS\n70000009|ACT|extra\n70000010|NE\xffW\n")
    rows = {r["list_no"]: r for r in read_snapshot_files(spark, str(folder), 1).collect()}
    assert rows["70000009"]["status"] == "ACT"
    assert rows["70000010"]["status"] == "NEW"


def test_landed_folder_feeds_the_sync(spark):
    import datetime as dt

    from hearth.plans.feeds import land_snapshot_folder
    from hearth.plans.sync import plan_sync
    from hearth.sources.tables import LISTING_SCHEMA

    folder = Path(tempfile.mkdtemp(prefix="hearth-landing-"))
    # Made-up feed lines for the test.
    (folder / "idx_sf.txt").write_text("LIST_NO|LIST_PRICE|STATUS\n70000001|450000|ACT\n70000002|99|RAC\n")
    (folder / "idx_mf.txt").write_text("")
    store = TableStore(spark, tempfile.mkdtemp(prefix="hearth-landing-store-"))
    when = dt.datetime(2026, 3, 1, 6)
    land_snapshot_folder(spark, str(folder), 1, store, when)
    files = {r["file_name"]: r["outcome"] for r in store.read("feed_files").collect()}
    assert files == {"idx_sf.txt": "ok", "idx_mf.txt": "failed"}
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    result = plan_sync(empty, store.read("feed_rows"), store.read("feed_files"), 1, None, when)
    assert sorted((r["listing_key"], r["op"]) for r in result.changes.collect()) == [
        ("70000001", "create"), ("70000002", "create")]
    assert sorted(r["id"] for r in result.table.collect()) == [1, 2]
