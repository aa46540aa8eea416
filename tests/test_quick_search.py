"""Searches over the search tables return what a scan of all listings returns, from fewer of them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.functions import payload as P
from hearth.operators import search
from hearth.plans import quick_search as Q
from hearth.sources.store import TableStore
from hearth.sources.tables import LISTING_SCHEMA, LISTING_TABLE, listing_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    listings = listing_table(spark, odd)
    return listings.cache(), Q.build_search_tables(spark, odd), search.busiest_agent(listings)


def rows(df):
    return sorted(map(str, df.collect()))


def slices_read(df) -> int:
    return len({f.rsplit("/", 2)[1] for f in df.inputFiles() if Q.BY_TIME in f})


@pytest.mark.parametrize("terms", [["Ridge"], ["ridge", "12 %st"], ["AG"], ["é"], ["LIST_AGENT"], ["no such text"], ["_ain S%t"]])
@pytest.mark.parametrize("ignore_case", [False, True])
def test_text_search_equals_a_full_scan(tables, terms, ignore_case):
    listings, store, _ = tables
    for negate in (False, True):
        assert rows(Q.text_search(store, terms, ignore_case, negate)) == rows(search.payload_search(listings, terms, ignore_case, negate))


def test_probes_read_only_candidates(tables):
    listings, store, agent = tables
    probes = {"agent": agent, "street": "Ridge"}
    found = Q.listings_mentioning(store, list(probes.values()))
    assert rows(search.payload_match_flags(found, probes)) == rows(search.payload_match_flags(listings, probes))
    rare = listings.filter(F.length("listing_key") > 6).select(F.min("listing_key")).first()[0]
    assert slices_read(Q.listings_mentioning(store, [rare])) < 4 < slices_read(store.read(Q.BY_TIME))


def test_pages_equal_a_full_scan(tables):
    listings, store, agent = tables
    for filters in ({}, {"min_price": 300_000, "exclude_sold": True}, {"status": "none has this"}):
        for featured, limit, offset in ((agent, 20, 0), (None, 20, 0), (agent, 7, 90), (None, 50, 1440)):
            assert rows(Q.search_page(store, featured, limit, offset, **filters)) == rows(
                search.search_listings(listings, featured_agent=featured, limit=limit, offset=offset, **filters))
    for who in (None, agent):
        assert rows(Q.newest_page(store, 30, who)) == rows(search.browse_newest(listings, 30, who))
    assert rows(Q.featured_page(store, agent, 40)) == rows(search.featured_listings(listings, agent, 40))


def test_first_page_reads_only_recent_slices(tables):
    _, store, _ = tables
    assert slices_read(Q.newest_listings(store, 20)) == 1
    assert slices_read(Q.newest_listings(store, 200, P.data("ListPrice").isNotNull())) <= 4


def test_texts_with_line_breaks_and_other_letters(spark):
    # Made-up payloads for the test.
    empty = dict.fromkeys(LISTING_SCHEMA.fieldNames())
    texts = ["one\ntwo", "one\r\ntwo", "İstanbul ΑΣ", "ΑΣΑ old", "a\\b c", None]
    listings = spark.createDataFrame([tuple((empty | {"id": i, "data": {"k": t}}).values()) for i, t in enumerate(texts)], LISTING_SCHEMA)
    root = tempfile.mkdtemp(prefix="hearth-search-test-")
    TableStore(spark, root).publish({LISTING_TABLE: listings})
    store = Q.build_search_tables(spark, root)
    for term in ("e\ntw", "e\r\nt", "istanbul", "stanbul ασ", "ΑΣ", "a\\b", "one%two", "k"):
        for fold in (False, True):
            assert rows(Q.text_search(store, [term], fold)) == rows(search.payload_search(listings, [term], fold)), (term, fold)


def test_search_tables_follow_the_listings_of_a_store(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    some = listing_table(spark, odd).limit(30)
    store.publish({LISTING_TABLE: some})
    Q.build_search_tables(spark, store.root)
    built = store.version()
    Q.build_search_tables(spark, store.root)
    assert store.version() == built
    store.publish({LISTING_TABLE: spark.createDataFrame([], LISTING_SCHEMA)})
    assert Q.newest_page(Q.build_search_tables(spark, store.root)).count() == 0
    assert Q.text_search(store, ["Ridge"]).count() == 0
