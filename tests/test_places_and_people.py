"""Comparables, neighborhood listings, town flow, merged contacts and failed syncs, against plain loops over small rows."""

from __future__ import annotations

import math
import random

import pytest

from hearth.operators import history, places
from hearth.plans import listings, sync
from hearth.session import checkpoint_root, new_work_dir

LINE = ("list_no string, property_type string, status string, list_price string, square_feet string, "
        "latitude string, longitude string")


def kilometres(a, b):
    (la, lo), (lb, ln) = [(math.radians(float(r[5])), math.radians(float(r[6]))) for r in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ln - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_comparables_equal_a_comparison_of_all_pairs(spark):
    checkpoint_root(spark)
    rng = random.Random(3)
    rows = [(f"k{i:03}", rng.choice("AB"), "ACT", "100", "50", f"{42 + rng.gauss(0, .03):.4f}", f" {-71 + rng.gauss(0, .05):.4f}")
            for i in range(250)]
    rows += [(f"same{i:02}", "A", "ACT", "200", "50", "42.0", "-71.0") for i in range(20)]  # one crowded address
    odd = [("no price", "A", "ACT", None, "50", "42", "-71"), ("nowhere", "A", "ACT", "1", "50", "0", "x"),
           ("sold", "A", "SOLD", "1", "50", "42", "-71"), ("no type", None, "ACT", "1", "50", "42", "-71")]
    want = set()
    for a in rows:
        near = sorted((round(kilometres(a, b), 9), b[0]) for b in rows if b[0] != a[0] and b[1] == a[1] and kilometres(a, b) <= 5)
        want |= {(a[0], i + 1, key) for i, (_, key) in enumerate(near[:5])}
    got = places.comparable_listings(spark.createDataFrame(rows + odd, LINE)).collect()
    assert {(r["listing_key"], r["rank"], r["comparable_key"]) for r in got} == want
    assert len(got) == len(want)


def test_listings_inside_linked_neighborhoods(spark):
    square = '{"type":"Polygon","coordinates":[[[-71.5,42.0],[-71.0,42.0],[-71.0,42.5],[-71.5,42.5]]]}'
    corner = '{"type":"Polygon","coordinates":[[[-71.02,42.0],[-71.0,42.0],[-71.0,42.02]]]}'
    areas = spark.createDataFrame([(1, square), (2, corner), (3, None), (4, "no shape"), (5, '{"type":"Point","coordinates":[1,2]}')],
                                  "id long, geojson string")
    now = [("a", "A", "ACT", "90", "1", "42.001", "-71.005"), ("b", "A", "ACT", "90", "1", "42.4", "-71.4"),
           ("c", "A", " SLD ", "90", "1", "42.4", "-71.4"), ("d", "A", "ACT", "90", "1", "43", "-71.4"), ("e", "A", None, "x", "1", "42.1", "-71.1")]
    past = [("a", "A", "ACT", "100", "1", "0", "0"), ("e", "A", "ACT", "100", "1", "0", "0")]
    links = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 2), (9, 1), (7, 4)], "contact_id long, neighborhood_id long")
    people = spark.createDataFrame([(7,), (8,)], "id long")
    got = places.contact_area_listings(spark.createDataFrame(now, LINE), spark.createDataFrame(past, LINE), areas, links, people)
    assert {tuple(r) for r in got.collect()} == {(7, "a", 2, "cheaper"), (7, "b", 1, "new"), (7, "e", 1, "same"), (8, "a", 1, "cheaper")}


def test_town_flow_follows_moves_returns_and_sales(spark):
    states = spark.createDataFrame(
        [(1, "a", "X", "ACT"), (1, "b", "X", " SOLD"), (2, "a", None, "ACT"), (4, "a", "X", "ACT"), (4, "c", "X", "ACT")],
        "snapshot_id long, list_no string, town_num string, status string")
    got = {tuple(r) for r in history.town_flow(states, [1, 2, 4]).collect()}
    assert got == {(1, "X", 2, 2, 0, 0, 0), (2, "X", 0, 0, 0, 2, 1), (2, None, 1, 1, 0, 0, 0),
                   (4, "X", 2, 2, 1, 0, 0), (4, None, 0, 0, 0, 1, 0)}


def test_failed_sync_is_logged_and_synced_listings_can_be_searched(spark, smallest):
    store = new_work_dir(spark, "test-log")
    with pytest.raises(ValueError):
        sync.snapshot_sync(spark, smallest, snapshot=10**6, store_dir=store)
    sync.snapshot_sync(spark, smallest, store_dir=store)
    log = sync.run_log(spark, sync.open_store(spark, store, "test")).orderBy("run_id").collect()
    assert [r["status"] for r in log] == ["failed", "success"] and "marker" in log[0]["error"]
    assert listings.listing_search(spark, store).count() == spark.read.parquet(f"{smallest}/listing_docs.parquet").count() + log[1]["created"]
    assert listings.sync_run_stats(spark, store).count() == 1


def test_pages_hold_what_the_paged_search_returns(spark, smallest):
    pages = listings.listing_search_paged(spark, smallest, state="MA", featured_agent="CN204417").collect()
    second = listings.listing_search(spark, smallest, state="MA", featured_agent="CN204417", limit=20, offset=20).collect()
    assert {(r["position"], r["id"]) for r in pages if r["page"] == 2} == {(r["position"], r["id"]) for r in second}
