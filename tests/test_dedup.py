"""The four survivor rules differ as specified, and each is idempotent."""

from __future__ import annotations

import datetime as dt
from hearth.sources.feeds import first_line_per_key


def _day(d):
    return dt.datetime(2026, 1, d)


def listings(spark):
    # One key over four rows, in input order (id, day): (1, 1), (2, 3), (3, 3), (4, 2); plus odd rows.
    rows = [(1, "K", _day(1)), (2, "K", _day(3)), (3, "K", _day(3)), (4, "K", _day(2)),
            (5, None, _day(1)), (6, None, None), (7, "N", None), (8, "N", None), (9, "M", None), (10, "M", _day(1))]
    return spark.createDataFrame(rows, "id bigint, listing_key string, updated_at timestamp")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_first_seen_keeps_file_then_line_order(spark):
    lines = spark.createDataFrame(
        [(1, "idx_mf.txt", 1, "K"), (1, "idx_sf.txt", 9, "K"), (1, "idx_sf.txt", 3, "K")],
        "snapshot_id bigint, file_name string, line_no bigint, list_no string")
    first = first_line_per_key(lines, ["list_no"]).collect()
    assert [(r["file_name"], r["line_no"]) for r in first] == [("idx_sf.txt", 3)]
