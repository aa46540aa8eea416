"""Listing search, cards and look-ups for the front end and for support checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import payload as P
from hearth.functions.status import SOLD_CODE, category
from hearth.functions.text import contains_like, digits_int, nonempty, plain_decimal, strip
from hearth.operators.ranking import all_ranked, newest_first, page, top_ranked

MAX_SEARCH_LIMIT = 50_000
MAX_CARD_LIMIT = 100


def busiest_agent(listings: DataFrame) -> str | None:
    """The agent with the most listing rows (ties: smallest id), the home page's default feature."""
    row = (listings.select(P.listing_agent().alias("agent")).filter(F.col("agent").isNotNull())
           .groupBy("agent").count().orderBy(F.desc("count"), F.asc("agent")).first())
    return row["agent"] if row else None


def is_featured(agent_id: str | None) -> Column:
    """The listing's agent (see ``listing_agent``) equals the featured agent exactly."""
    if agent_id is None:
        return F.lit(False)
    return F.coalesce(P.listing_agent() == agent_id, F.lit(False))


def search_order(agent_id: str | None) -> list[Column]:
    """Main search order: featured agent first, then newest (NULL time first), then id."""
    return [is_featured(agent_id).desc(), *newest_first(), F.col("id").asc()]


def search_filter(city: str | None = None, state: str | None = None, min_price=None, max_price=None,
                  bedrooms=None, bathrooms=None, status: str | None = None,
                  exclude_sold: bool = False) -> Column:
    """AND of the main search's optional filters, read from the payload with numeric fallbacks."""
    cond = F.lit(True)
    price = F.coalesce(plain_decimal(P.data("ListPrice")), F.lit(0))
    if city is not None:
        cond &= F.coalesce(contains_like(P.data("City"), city, ignore_case=True), F.lit(False))
    if state is not None:
        cond &= F.coalesce(P.data("StateOrProvince") == state, F.lit(False))
    if min_price is not None:
        cond &= price >= F.lit(min_price)
    if max_price is not None:
        cond &= price <= F.lit(max_price)
    if bedrooms is not None:
        beds = F.coalesce(plain_decimal(P.data("BedroomsTotal")), plain_decimal(P.data("NO_BEDROOMS")), F.lit(0))
        cond &= beds >= F.lit(bedrooms)
    if bathrooms is not None:
        baths = F.coalesce(plain_decimal(P.data("BathroomsTotalInteger")),
                           plain_decimal(P.data("NO_FULL_BATHS")), F.lit(0))
        cond &= baths >= F.lit(bathrooms)
    if status is not None:
        cond &= F.coalesce(F.col("listingstatus") == status, F.lit(False))
    if exclude_sold:
        cond &= F.col("listingstatus").isNotNull() & (F.col("listingstatus") != SOLD_CODE)
    return cond


def search_listings(listings: DataFrame, city=None, state=None, min_price=None, max_price=None,
                    bedrooms=None, bathrooms=None, status=None, exclude_sold=False,
                    featured_agent: str | None = None, limit: int = 25_000, offset: int = 0) -> DataFrame:
    """The main listing search, paged: position, id, listing_key, updated_at, is_featured."""
    if not 1 <= limit <= MAX_SEARCH_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_SEARCH_LIMIT}")
    if offset < 0:
        raise ValueError("offset must not be negative")
    hits = (listings.filter(search_filter(city, state, min_price, max_price, bedrooms, bathrooms,
                                          status, exclude_sold))
            .withColumn("is_featured", is_featured(featured_agent)))
    order = [F.col("is_featured").desc(), *newest_first(), F.col("id").asc()]
    return page(hits, order, limit, offset).select("position", "id", "listing_key", "updated_at", "is_featured")


def search_pages(listings: DataFrame, featured_agent: str | None, limit: int, **filters) -> DataFrame:
    """All matches of the main search with their page of ``limit`` rows and their position over all pages.

    One distributed sort numbers the matches, instead of one search per page.
    """
    hits = listings.filter(search_filter(**filters)).select(
        "id", "listing_key", "updated_at", is_featured(featured_agent).alias("is_featured"))
    ranked = all_ranked(hits, [F.col("is_featured").desc(), *newest_first(), F.col("id").asc()], "position", "long")
    number = F.floor((F.col("position") - 1) / limit).cast("long") + 1
    return ranked.select(number.alias("page"), "position", "id", "listing_key", "updated_at", "is_featured")


def browse_orders(neighborhoods: DataFrame, listings: DataFrame, runs: DataFrame, n_listings: int = 5,
                  n_runs: int = 10) -> DataFrame:
    """Three ordered sections: all neighborhoods by name, the first listings by id, the latest runs oldest first."""
    def section(name: str, rows: DataFrame, row_id: str, label: str, at: str) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), "position", F.col(row_id).alias("id"),
                           F.col(label).alias("label"), F.col(at).alias("at"))

    by_name = all_ranked(neighborhoods.select("id", "name", "created_at"),
                         [F.col("name").asc_nulls_last(), F.col("id").asc()], "position")
    first = top_ranked(listings.select("id", "listing_key", "updated_at"), [F.col("id").asc()], n_listings, "position")
    latest = runs.select("run_id", "status", "started_at").orderBy(F.desc("started_at"), F.desc("run_id")).limit(n_runs)
    shown = top_ranked(latest, [F.col("started_at").asc(), F.col("run_id").asc()], n_runs, "position")
    return (section("neighborhoods", by_name, "id", "name", "created_at")
            .unionByName(section("listings", first, "id", "listing_key", "updated_at"))
            .unionByName(section("runs", shown, "run_id", "status", "started_at")))


def _either(raw_value: Column, data_value: Column, test) -> Column:
    return F.coalesce(test(raw_value), F.lit(False)) | F.coalesce(test(data_value), F.lit(False))


def card_value(raw_key: str, data_key: str) -> Column:
    """Raw feed value if the raw line has the key, else the payload value if present, else ''."""
    return (F.when(P.has(P.raw_map(), raw_key), P.raw(raw_key))
            .when(P.has(P.data_map(), data_key), P.data(data_key)).otherwise(F.lit("")))


def search_cards(listings: DataFrame, city: str | None = None, min_price: int | None = None,
                 max_price: int | None = None, bedrooms: int | None = None, agent_id: str | None = None,
                 limit: int = 50) -> DataFrame:
    """Second search form: each filter is met by the raw feed value OR the payload value."""
    if not 1 <= limit <= MAX_CARD_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_CARD_LIMIT}")
    cond = F.lit(True)
    if city:
        cond &= _either(P.raw("CITY"), P.data("City"), lambda c: contains_like(c, city, ignore_case=True))
    raw_price, data_price = digits_int(P.raw("LIST_PRICE")), digits_int(P.data("ListPrice"))
    if min_price:
        cond &= _either(raw_price, data_price, lambda c: c >= min_price)
    if max_price:
        cond &= _either(raw_price, data_price, lambda c: c <= max_price)
    if bedrooms:
        cond &= _either(digits_int(P.raw("NO_BEDROOMS")), digits_int(P.data("BedroomsTotal")),
                        lambda c: c == bedrooms)
    if agent_id:
        cond &= F.coalesce(P.raw("LIST_AGENT") == agent_id, F.lit(False))
    hits = listings.filter(cond).select(
        "id", "listing_key", "updated_at",
        card_value("LIST_PRICE", "ListPrice").alias("card_price"),
        card_value("STATUS", "ListingStatus").alias("card_status"))
    order = [*newest_first(), F.col("id").asc()]
    return top_ranked(hits, order, limit, "position", "long").select(
        "position", "id", "listing_key", "card_price", "card_status")


# Card fields: output name, then the keys tried in the source map, in order.
CARD_FIELDS = [
    ("LIST_PRICE", ["LIST_PRICE", "ListPrice"]),
    ("STREET_NO", ["STREET_NUMBER"]),
    ("STREET_NAME", ["STREET_NAME", "StreetName"]),
    ("CITY", ["CITY", "City"]),
    ("STATE", ["STATE", "StateOrProvince"]),
    ("ZIP_CODE", ["ZIP_CODE", "PostalCode"]),
    ("NO_BEDROOMS", ["NO_BEDROOMS", "BedroomsTotal"]),
    ("NO_FULL_BATHS", ["NO_FULL_BATHS", "BathroomsFull"]),
    ("SQUARE_FEET", ["SQUARE_FEET", "LivingArea"]),
    ("STATUS", ["STATUS", "ListingStatus"]),
    ("REMARKS", ["REMARKS", "PublicRemarks"]),
    ("LATITUDE", ["LATITUDE", "Latitude"]),
    ("LONGITUDE", ["LONGITUDE", "Longitude"]),
    ("LIST_AGENT_NAME", ["LIST_AGENT_NAME"]),
    ("LIST_AGENT_ID", ["LIST_AGENT"]),
]
CARD_COLUMNS = ["LIST_NO"] + [name for name, _ in CARD_FIELDS] + ["IS_FEATURED"]


def listing_cards(listings: DataFrame, agent_id: str | None, agent_name: str | None) -> DataFrame:
    """The seventeen-field front-end card of every listing.

    The source map is the raw feed line when present, else the payload, never
    mixed.  Each field takes the first key present (a NULL value counts), else
    the second, else ''.  The featured agent is flagged and shown under ``agent_name``.
    """
    src = F.when(P.raw_map().isNotNull(), P.raw_map()).otherwise(P.data_map())
    fields = {name: P.first_present(src, keys, "") for name, keys in CARD_FIELDS}
    featured = F.coalesce(fields["LIST_AGENT_ID"] == agent_id, F.lit(False)) if agent_id else F.lit(False)
    fields["LIST_AGENT_NAME"] = F.when(featured, F.lit(agent_name)).otherwise(fields["LIST_AGENT_NAME"])
    return listings.select(
        "id", F.col("listing_key").alias("LIST_NO"),
        *[fields[name].alias(name) for name, _ in CARD_FIELDS], featured.alias("IS_FEATURED"))


def _printed(m: Column, key: str, fallback: Column) -> Column:
    # Python-style printing of a present key: a NULL value prints as 'None'.
    return F.when(P.has(m, key), F.coalesce(m.getItem(key), F.lit("None"))).otherwise(fallback)


def address_report(listings: DataFrame) -> DataFrame:
    """Printable address, agent, price and status of rows carrying a raw feed line."""
    raw, data = P.raw_map(), P.data_map()
    no = _printed(raw, "STREET_NUMBER", F.lit(""))
    street = _printed(raw, "STREET_NAME", F.lit("Unknown Street"))
    city = _printed(raw, "CITY", _printed(data, "City", F.lit("Unknown City")))
    state = _printed(raw, "STATE", F.lit("Unknown State"))
    zip_code = _printed(raw, "ZIP_CODE", F.lit("Unknown Zip"))
    address = strip(F.concat(no, F.lit(" "), street, F.lit(", "), city, F.lit(", "), state, F.lit(" "), zip_code))
    return listings.filter(raw.isNotNull()).select(
        "id", "listing_key", address.alias("address"),
        _printed(raw, "LIST_AGENT", F.lit("Unknown Agent")).alias("agent"),
        _printed(raw, "LIST_PRICE", _printed(data, "ListPrice", F.lit("Unknown Price"))).alias("price"),
        _printed(raw, "STATUS", F.lit("Unknown Status")).alias("status"))


def status_of(field: str) -> Column:
    """Status from the promoted column ('column') or from the payload ('payload')."""
    if field == "column":
        return F.col("listingstatus")
    if field == "payload":
        return P.data("ListingStatus")
    raise ValueError("field must be 'column' or 'payload'")


def categorize_status(listings: DataFrame, field: str = "column") -> DataFrame:
    """Label each listing For Sale, For Rent, Sold or Unknown from its exact status code."""
    s = status_of(field)
    return listings.select("id", s.alias("status"), category(s).alias("category"))


def lookup_keys(listings: DataFrame, requested: DataFrame) -> DataFrame:
    """Listings for a batch of requested keys (all duplicates), plus a not-found row per missing key.

    ``requested`` has one column ``requested_key``.  One left join on the key.
    """
    keys = requested.select("requested_key").filter(F.col("requested_key").isNotNull()).distinct()
    found = listings.select(F.col("listing_key").alias("requested_key"), "id", "updated_at")
    out = keys.join(found, "requested_key", "left")
    return out.select("requested_key", "id", "updated_at", F.col("id").isNotNull().alias("found"))


def payload_search(listings: DataFrame, terms: Sequence[str], ignore_case: bool = False,
                   negate: bool = False) -> DataFrame:
    """Rows whose payload mentions any term (LIKE wildcards) in a key or value; or none, with ``negate``."""
    if not terms:
        raise ValueError("terms must not be empty")
    hit = P.payload_mentions_any(terms, ignore_case)
    return listings.filter(~hit if negate else hit).select("id", "listing_key")


def payload_match_flags(listings: DataFrame, probes: Mapping[str, str]) -> DataFrame:
    """For rows matched by any probe, one row per probe saying whether it matched."""
    names = list(probes)
    flags = listings.select("id", *[P.payload_mentions(probes[n]).alias(f"_p{i}") for i, n in enumerate(names)])
    any_hit = F.lit(False)
    for i in range(len(names)):
        any_hit = any_hit | F.col(f"_p{i}")
    pairs = F.array(*[F.struct(F.lit(n).alias("probe"), F.col(f"_p{i}").alias("matched"))
                      for i, n in enumerate(names)])
    return flags.filter(any_hit).select("id", F.inline(pairs))


def address_search(listings: DataFrame, streets: Sequence[str], number: str,
                   agent_id: str | None = None) -> DataFrame:
    """Exact street and number hits (tier 1), else up to five street-only hits (tier 2)."""
    street = F.when(P.raw_map().isNotNull(), P.raw("STREET_NAME")).otherwise(P.data("StreetName"))
    house = F.when(P.raw_map().isNotNull(), P.raw("STREET_NUMBER")).otherwise(P.data("StreetNumber"))
    street_hit = F.lit(False)
    for s in streets:
        street_hit = street_hit | F.coalesce(F.lower(street).contains(s.lower()), F.lit(False))
    exact = street_hit & F.coalesce(house == number, F.lit(False))
    if agent_id is not None:
        exact = exact | F.coalesce(P.raw("LIST_AGENT") == agent_id, F.lit(False)) \
            | F.coalesce(P.data("LIST_AGENT") == agent_id, F.lit(False))
    tier1 = listings.filter(exact).select("id", "listing_key", F.lit(1).alias("tier"))
    if not tier1.isEmpty():
        return tier1
    fallback = listings.filter(street_hit).select("id", "listing_key", "updated_at")
    return (fallback.orderBy(*newest_first(), F.col("id").asc()).limit(5)
            .select("id", "listing_key", F.lit(2).alias("tier")))


def price_band(listings: DataFrame, lo, hi, status: str | None = None) -> DataFrame:
    """Rows whose column price (else payload price) lies in ``[lo, hi]``, optionally with a status."""
    price = F.coalesce(plain_decimal(F.col("listprice")), plain_decimal(P.data("ListPrice")))
    out = listings.select("id", "listing_key", "listingstatus", price.alias("price"))
    out = out.filter(F.col("price").between(F.lit(lo), F.lit(hi)))
    if status is not None:
        out = out.filter(F.col("listingstatus") == status)
    return out.select("id", "listing_key", "price")


def suspected_rentals(listings: DataFrame, below=10_000, n: int = 15) -> DataFrame:
    """ACT listings priced under ``below`` (likely monthly rents): the ``n`` cheapest and the total."""
    matches = (listings.filter(F.col("listingstatus") == "ACT")
               .select("id", "listing_key", plain_decimal(P.data("ListPrice")).alias("price"))
               .filter(F.col("price") < F.lit(below)))
    total = matches.count()
    cheapest = top_ranked(matches, [F.col("price").asc(), F.col("id").asc()], n)
    return cheapest.select("rank", "id", "listing_key", "price", F.lit(total).cast("long").alias("total"))


def sold_listing_counts(listings: DataFrame) -> DataFrame:
    """Sold listings per status text, by exact code match and by fuzzy text match."""
    col_s, pay_s = F.col("listingstatus"), P.data("ListingStatus")
    exact = F.coalesce(col_s.isin("SOLD", "SLD"), F.lit(False)) | F.coalesce(pay_s.isin("SOLD", "SLD"), F.lit(False))

    def fuzzy_one(c: Column) -> Column:
        low = F.lower(c)
        return F.coalesce(low.contains("sold") | low.contains("sld"), F.lit(False))

    fuzzy = fuzzy_one(col_s) | fuzzy_one(pay_s)
    modes = F.filter(F.array(F.when(exact, F.lit("exact")), F.when(fuzzy, F.lit("fuzzy"))), lambda m: m.isNotNull())
    return (listings.select(F.coalesce(col_s, pay_s).alias("status"), F.explode(modes).alias("mode"))
            .groupBy("mode", "status").agg(F.count(F.lit(1)).alias("rows"))
            .select("mode", "status", "rows"))


def featured_listings(listings: DataFrame, agent_id: str, n: int = 6) -> DataFrame:
    """The agent's listings (raw LIST_AGENT) first, then the newest others."""
    flagged = listings.select("id", "listing_key", "updated_at",
                              F.coalesce(P.raw("LIST_AGENT") == agent_id, F.lit(False)).alias("is_agent"))
    order = [F.col("is_agent").desc(), *newest_first(), F.col("id").asc()]
    return top_ranked(flagged, order, n).select("rank", "id", "listing_key", "is_agent")


def featured_mix(listings: DataFrame, agent_id: str, own: int = 2, other: int = 1) -> DataFrame:
    """The newest ``own`` listings mentioning the agent, then the newest ``other`` not mentioning it."""
    flagged = listings.select("id", "listing_key", "updated_at",
                              P.payload_contains(agent_id).alias("mentions"))
    order = [*newest_first(), F.col("id").asc()]
    mine = top_ranked(flagged.filter(F.col("mentions")), order, own, "slot")
    rest = top_ranked(flagged.filter(~F.col("mentions")), order, other, "slot")
    rest = rest.withColumn("slot", (F.col("slot") + own).cast("int"))
    return mine.unionByName(rest).select("slot", "id", "listing_key")


def browse_newest(listings: DataFrame, n: int = 20, agent_id: str | None = None) -> DataFrame:
    """Newest listings (all, or one agent's by raw or payload LIST_AGENT), newest first."""
    rows = listings
    if agent_id is not None:
        rows = rows.filter(F.coalesce(P.raw("LIST_AGENT") == agent_id, F.lit(False))
                           | F.coalesce(P.data("LIST_AGENT") == agent_id, F.lit(False)))
    order = [*newest_first(), F.col("id").desc()]
    return top_ranked(rows.select("id", "listing_key", "updated_at"), order, n).select(
        "rank", "id", "listing_key", "updated_at")


def requested_feed_keys(lines: DataFrame) -> DataFrame:
    """Distinct non-empty listing keys of feed lines, as ``requested_key``."""
    return lines.filter(nonempty(F.col("list_no"))).select(F.col("list_no").alias("requested_key")).distinct()
