"""Listing-table jobs: searches, cards, audits and reports over ``{root}/listing_docs.parquet``.

Each function takes ``(spark, root)`` plus optional parameters and returns a
DataFrame.  Where the featured agent is not given, the agent with the most
listings is featured.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import audit, dedup, search
from hearth.sources import tables as TB
from hearth.sources.feeds import snapshot_lines
from hearth.sources.tables import listing_table, read_table

FEATURED_NAME = "Featured Agent"


def _agent(listings: DataFrame, agent_id: str | None) -> str | None:
    return agent_id if agent_id is not None else search.busiest_agent(listings)


def listing_search(spark: SparkSession, root: str, city=None, state=None, min_price=None,
                   max_price=None, bedrooms=None, bathrooms=None, status=None, exclude_sold=False,
                   featured_agent: str | None = None, limit: int = 25_000, offset: int = 0) -> DataFrame:
    """Main search, featured agent first; only the filters that are given apply."""
    listings = listing_table(spark, root)
    return search.search_listings(listings, city, state, min_price, max_price, bedrooms, bathrooms, status,
                                  exclude_sold, _agent(listings, featured_agent), limit, offset)


def listing_search_paged(spark: SparkSession, root: str, city=None, state=None, bathrooms=None,
                         featured_agent: str | None = None, limit: int = 20) -> DataFrame:
    """Every page of the main search, as a client sees them that pages to the end."""
    listings = listing_table(spark, root)
    return search.search_pages(listings, _agent(listings, featured_agent), limit, city=city, state=state,
                               bathrooms=bathrooms)


def browse_orders(spark: SparkSession, root: str, n_listings: int = 5, n_runs: int = 10) -> DataFrame:
    """Start page of the admin view: neighborhoods by name, the first listings by id and the latest sync runs."""
    return search.browse_orders(read_table(spark, root, TB.CRM_NEIGHBORHOODS), listing_table(spark, root),
                                read_table(spark, root, TB.SYNC_RUNS), n_listings, n_runs)


def card_search(spark: SparkSession, root: str, city=None, min_price=None, max_price=None,
                bedrooms=None, agent_id=None, limit: int = 50) -> DataFrame:
    """Second search form over raw-or-payload values, newest first, as cards."""
    return search.search_cards(listing_table(spark, root), city, min_price, max_price, bedrooms, agent_id, limit)


def listing_cards(spark: SparkSession, root: str, agent_id: str | None = None,
                  agent_name: str = FEATURED_NAME) -> DataFrame:
    """Every listing as a front-end card, the featured agent flagged and renamed."""
    listings = listing_table(spark, root)
    return search.listing_cards(listings, _agent(listings, agent_id), agent_name)


def address_report(spark: SparkSession, root: str) -> DataFrame:
    """Printable address lines for listings with a raw feed line."""
    return search.address_report(listing_table(spark, root))


def status_categories(spark: SparkSession, root: str, field: str = "column") -> DataFrame:
    """Front-end category of every listing."""
    return search.categorize_status(listing_table(spark, root), field)


def payload_text_search(spark: SparkSession, root: str, terms: Sequence[str] | None = None,
                        ignore_case: bool = False, negate: bool = False) -> DataFrame:
    """Listings whose document mentions any term; by default the featured agent's id."""
    listings = listing_table(spark, root)
    return search.payload_search(listings, terms or [_agent(listings, None)], ignore_case, negate)


def payload_match_flags(spark: SparkSession, root: str, probes: Mapping[str, str] | None = None) -> DataFrame:
    """Which probes matched each mentioning row; by default the featured agent and the sold marks."""
    listings = listing_table(spark, root)
    if probes is None:
        probes = {"agent": _agent(listings, None), "sold": "SOLD", "auto_marked": "auto_marked_sold"}
    return search.payload_match_flags(listings, probes)


def address_search(spark: SparkSession, root: str, streets: Sequence[str] = ("Ridge",), number: str = "12",
                   agent_id: str | None = None) -> DataFrame:
    """Listing by street and house number, with the street-only fallback."""
    return search.address_search(listing_table(spark, root), list(streets), number, agent_id)


def price_band_listings(spark: SparkSession, root: str, lo=100_000, hi=300_000, status=None) -> DataFrame:
    """Listings priced inside an inclusive band."""
    return search.price_band(listing_table(spark, root), lo, hi, status)


def suspected_rentals(spark: SparkSession, root: str, below=10_000, n: int = 15) -> DataFrame:
    """Active sale listings priced like rents."""
    return search.suspected_rentals(listing_table(spark, root), below, n)


def sold_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sold listings per status text, exact and fuzzy."""
    return search.sold_listing_counts(listing_table(spark, root))


def featured_listings(spark: SparkSession, root: str, agent_id: str | None = None, n: int = 6) -> DataFrame:
    """Home page: the featured agent's listings, then the newest others."""
    listings = listing_table(spark, root)
    return search.featured_listings(listings, _agent(listings, agent_id), n)


def featured_mix(spark: SparkSession, root: str, agent_id: str | None = None) -> DataFrame:
    """Home page mix of two listings mentioning the agent and one that does not."""
    listings = listing_table(spark, root)
    return search.featured_mix(listings, _agent(listings, agent_id))


def browse_newest(spark: SparkSession, root: str, n: int = 20, agent_id: str | None = None) -> DataFrame:
    """Newest listings for browsing."""
    return search.browse_newest(listing_table(spark, root), n, agent_id)


def listing_key_lookup(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """Listings for every key of a feed snapshot (default the newest), with the keys not found."""
    feed_rows = read_table(spark, root, TB.FEED_ROWS)
    if snapshot is None:
        snapshot = feed_rows.agg(F.max("snapshot_id").alias("s")).first()["s"]
    requested = search.requested_feed_keys(snapshot_lines(feed_rows, None, snapshot))
    return search.lookup_keys(listing_table(spark, root), requested)


# -- audits --------------------------------------------------------------
COUNTED_TABLES = [TB.LISTING_TABLE, TB.FEED_ROWS, TB.FEED_FILES, TB.CRM_CONTACTS, TB.CRM_NEIGHBORHOODS,
                  TB.CRM_LINKS, TB.CRM_TIMELINE, TB.CRM_TASKS, TB.CRM_REQUESTS, TB.SYNC_RUNS]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every listing, feed and CRM table."""
    return audit.table_counts({name: read_table(spark, root, name) for name in COUNTED_TABLES})


def status_distribution(spark: SparkSession, root: str, field: str = "column") -> DataFrame:
    return audit.status_distribution(listing_table(spark, root), field)


def status_category_counts(spark: SparkSession, root: str, field: str = "column") -> DataFrame:
    return audit.category_counts(listing_table(spark, root), field)


def status_consistency(spark: SparkSession, root: str, top: int | None = 10) -> DataFrame:
    return audit.status_consistency(listing_table(spark, root), top)


def search_cap_status_split(spark: SparkSession, root: str, cap: int = 25_000,
                            featured_agent: str | None = None) -> DataFrame:
    """Status pairs inside and beyond the search's row cap."""
    listings = listing_table(spark, root)
    return audit.cap_analysis(listings, cap, _agent(listings, featured_agent))


def sold_search_position(spark: SparkSession, root: str, cap: int = 25_000, featured_agent: str | None = None,
                         among: str = "all") -> DataFrame:
    listings = listing_table(spark, root)
    return audit.sold_rank_position(listings, cap, _agent(listings, featured_agent), among)


def load_time_histogram(spark: SparkSession, root: str, unit: str = "minute") -> DataFrame:
    return audit.load_histogram(listing_table(spark, root), unit)


def load_time_histogram_second(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows per second of their update time, in order of time, to tell one load from two."""
    return load_time_histogram(spark, root, "second")


def provenance_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.provenance_counts(listing_table(spark, root))


def top_cities(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return audit.top_cities(listing_table(spark, root), n)


def payload_key_frequency(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return audit.payload_key_frequency(listing_table(spark, root), n)


def agent_portfolio(spark: SparkSession, root: str, agent_id: str | None = None) -> DataFrame:
    listings = listing_table(spark, root)
    return audit.agent_portfolio(listings, _agent(listings, agent_id))


def agent_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.agent_inventory(listing_table(spark, root))


def status_field_profile(spark: SparkSession, root: str, name_contains: str = "status") -> DataFrame:
    return audit.profile_fields(listing_table(spark, root), name_contains)


def sync_run_stats(spark: SparkSession, root: str, last: int = 50) -> DataFrame:
    return audit.run_stats(read_table(spark, root, TB.SYNC_RUNS), last)


def listing_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.quality_audit(listing_table(spark, root))


# -- duplicates ----------------------------------------------------------
def duplicate_key_report(spark: SparkSession, root: str, field: str = "listing_key",
                         top: int | None = None) -> DataFrame:
    return dedup.duplicate_keys(listing_table(spark, root), field, top)


def duplicate_address_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return dedup.duplicate_addresses(listing_table(spark, root), top)


def duplicate_row_report(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    return dedup.duplicate_rows(listing_table(spark, root), top)


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_summary(listing_table(spark, root))


def approx_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return dedup.approx_duplicate_summary(listing_table(spark, root))


def duplicate_key_members(spark: SparkSession, root: str, top: int = 10, agent_id: str | None = None) -> DataFrame:
    return dedup.duplicate_members(listing_table(spark, root), top, agent_id)


def listing_key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    return dedup.key_violations(listing_table(spark, root))
