"""Search paging and plan shape: pages partition the result; no Python UDFs; filters reach the scan."""

from __future__ import annotations

from hearth.plans import crm, feeds, listings, sync


FAMILY_HOMES = {"min_price": 100_000, "max_price": 300_000, "bedrooms": 3, "exclude_sold": True}


def test_pages_partition_the_search(spark, sf001):
    whole = [r["id"] for r in listings.listing_search(spark, sf001, **FAMILY_HOMES, limit=50_000).orderBy("position").collect()]
    pages = []
    for offset in range(0, len(whole) + 40, 40):
        page = listings.listing_search(spark, sf001, **FAMILY_HOMES, limit=40, offset=offset).orderBy("position").collect()
        assert all(r["position"] == offset + i + 1 for i, r in enumerate(page))
        pages += [r["id"] for r in page]
    assert pages == whole


def test_featured_rows_come_first(spark, sf001):
    rows = listings.listing_search(spark, sf001, min_price=None, max_price=None, bedrooms=None,
                                   exclude_sold=False).orderBy("position").collect()
    flags = [r["is_featured"] for r in rows]
    assert flags == sorted(flags, reverse=True) and any(flags)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_plans(spark, sf001):
    jobs = [listings.listing_search, listings.card_search, listings.listing_cards, listings.payload_match_flags,
            listings.status_field_profile, feeds.feed_validation_report, feeds.listing_change_history,
            sync.snapshot_diff, crm.contact_search, crm.crm_contact_profile]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = _plan(feeds.town_market_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan


def test_feed_jobs_read_only_their_columns(spark, sf001):
    jobs = [feeds.listing_lifecycle, feeds.listing_change_history, feeds.listing_price_changes, feeds.days_on_market,
            feeds.town_market_summary, feeds.price_quantiles_by_town, feeds.town_inventory_flow,
            feeds.contact_area_listings, feeds.dedup_first_seen, sync.snapshot_diff]
    for job in jobs:
        assert "remarks" not in _plan(job(spark, sf001)), job.__name__


def test_report_scans_the_lines_once(spark, sf001):
    scans = [line for line in _plan(feeds.feed_validation_report(spark, sf001)).splitlines() if "FileScan" in line]
    assert sum("remarks#" in scan for scan in scans) == 1
