"""Search edge cases on made-up listings: zero bounds, card fallbacks, featured shortfalls."""

from __future__ import annotations

import datetime as dt

from hearth.operators import search as S
from hearth.sources.tables import LISTING_SCHEMA, PROMOTED


def listing(i, key, data, raw=None, status="ACT", updated=None):
    promoted = {c: None for c in PROMOTED}
    promoted["listingstatus"] = status
    return (i, key, *[promoted[c] for c in PROMOTED], data, raw, updated or dt.datetime(2026, 3, 1, 0, i))


def table(spark):
    # Made-up listings for the test.
    return spark.createDataFrame([
        listing(1, "1", {"ListPrice": "0", "BedroomsTotal": "2"}, {"LIST_AGENT": "AG7", "LIST_PRICE": None}),
        listing(2, "2", {"ListPrice": " 250000 ", "NO_BEDROOMS": "4", "City": "Acton"}, None, status=None),
        listing(3, "3", {"ListPrice": "n/a", "LIST_AGENT_ID": "AG7"}, None, status="SOLD"),
        listing(4, "4", {"ListPrice": "300000", "BedroomsTotal": "3"}, {"LIST_PRICE": "300000", "NO_BEDROOMS": "3"}),
        listing(5, None, {"ListPrice": "120000"}, None, updated=dt.datetime(2026, 3, 2)),
    ], LISTING_SCHEMA)


def ids(df, col="id"):
    return [r[col] for r in df.orderBy("position").collect()]


def test_zero_is_a_real_bound_in_main_search(spark):
    # a missing or unparsable price counts as 0, so a 0..0 band finds those rows
    assert sorted(ids(S.search_listings(table(spark), min_price=0, max_price=0))) == [1, 3]


def test_exclude_sold_drops_null_status(spark):
    got = ids(S.search_listings(table(spark), exclude_sold=True))
    assert 2 not in got and 3 not in got and set(got) == {1, 4, 5}


def test_featured_first_then_newest(spark):
    assert ids(S.search_listings(table(spark), featured_agent="AG7")) == [3, 1, 5, 4, 2]


def test_zero_disables_card_filters(spark):
    assert set(ids(S.search_cards(table(spark), min_price=0, max_price=0, bedrooms=0))) == {1, 2, 3, 4, 5}
    assert ids(S.search_cards(table(spark), min_price=250_000, bedrooms=3)) == [4]


def test_card_fields_use_present_keys_even_when_null(spark):
    cards = {r["id"]: r for r in S.listing_cards(table(spark), "AG7", "Featured").collect()}
    assert cards[1]["LIST_PRICE"] is None  # raw has LIST_PRICE with a NULL value: no fallback to the payload
    assert cards[1]["IS_FEATURED"] and cards[1]["LIST_AGENT_NAME"] == "Featured"
    assert cards[2]["LIST_PRICE"] == " 250000 " and cards[2]["CITY"] == "Acton" and cards[2]["STREET_NO"] == ""
    assert not cards[3]["IS_FEATURED"]  # cards flag the feed's LIST_AGENT only


def test_featured_mix_leaves_shortfalls_empty(spark):
    mix = {r["slot"]: r["id"] for r in S.featured_mix(table(spark), "AG7").collect()}
    assert mix == {1: 3, 2: 1, 3: 5}
    mix = {r["slot"]: r["id"] for r in S.featured_mix(table(spark), "NOBODY").collect()}
    assert mix == {3: 5}


def addresses(spark):
    # Made-up listings with street data for the test.
    return spark.createDataFrame([
        listing(1, "1", {"StreetName": "Ridge Rd", "StreetNumber": "12"}, None),
        listing(2, "2", {"StreetName": "x"}, {"STREET_NAME": "Old Ridge Way", "STREET_NUMBER": "7", "LIST_AGENT": "AG9"}),
        listing(3, "3", {"StreetName": "Main St", "ListPrice": "150000", "LIST_AGENT": "AG9"}, None, status="NEW"),
        listing(4, "4", {"StreetName": "RIDGE HILL", "ListPrice": "$150,000"}, None),
    ], LISTING_SCHEMA)


def test_address_tiers(spark):
    exact = {(r["id"], r["tier"]) for r in S.address_search(addresses(spark), ["ridge"], "12").collect()}
    assert exact == {(1, 1)}
    fallback = {(r["id"], r["tier"]) for r in S.address_search(addresses(spark), ["ridge"], "99").collect()}
    assert fallback == {(1, 2), (2, 2), (4, 2)}
    with_agent = {(r["id"], r["tier"]) for r in S.address_search(addresses(spark), ["ridge"], "99", "AG9").collect()}
    assert with_agent == {(2, 1), (3, 1)}


def test_payload_search_case_and_negation(spark):
    df = addresses(spark)
    assert sorted(r["id"] for r in S.payload_search(df, ["ridge"]).collect()) == []
    assert sorted(r["id"] for r in S.payload_search(df, ["ridge"], ignore_case=True).collect()) == [1, 2, 4]
    assert sorted(r["id"] for r in S.payload_search(df, ["Ridge", "Main"], negate=True).collect()) == [4]
    assert sorted(r["id"] for r in S.payload_search(df, ["STREET_NUM_ER"]).collect()) == [2]


def test_price_band_with_status(spark):
    df = addresses(spark)
    assert [r["id"] for r in S.price_band(df, 100_000, 200_000).collect()] == [3]
    assert [r["id"] for r in S.price_band(df, 100_000, 200_000, "ACT").collect()] == []
