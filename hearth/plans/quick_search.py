"""Listing searches that read only the listings they may return.

``build_search_tables`` writes the listing table once more, laid out for searching:

- the listings dealt into slices of time, so the newest are found in the first slices;
- every run of three ASCII characters in a payload with the listings that hold it, so a
  text search reads the slices of its candidates and checks those.

The searches return what their counterparts over the whole listing table return.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import payload as P
from hearth.operators import search
from hearth.session import new_work_dir
from hearth.sources.store import Dealt, TableStore
from hearth.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, LISTING_TABLE, listing_table

BY_TIME = "listings_by_time"
PIECES = "payload_pieces"
PIECE = 3  # characters
RUNS = rf"(?=([\x01-\x7f]{{{PIECE}}}))"  # every run of ASCII characters, overlapping ones too; \0 stands between texts
LEAST_SLICES = 16
SLICE_ROWS = 500_000  # listings for which there is one more slice

BY_TIME_SCHEMA = T.StructType([T.StructField("row", T.LongType()), *LISTING_SCHEMA.fields])
PIECES_SCHEMA = T.StructType([T.StructField("piece", T.StringType()), T.StructField("row", T.LongType()),
                              T.StructField("slice", T.IntegerType())])


def _texts() -> Column:
    """All keys and values of a listing's payload maps."""
    parts = [F.coalesce(part(m), F.array().cast("array<string>"))
             for m in (P.data_map(), P.raw_map()) for part in (F.map_keys, F.map_values)]
    return F.concat(*parts)


def _slice_of(bounds: Sequence[int]) -> Column:
    """Number of a listing's slice: 0 for the newest and those without a time."""
    later = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b > F.unix_micros("updated_at"))
    return F.size(later)


def _piece_folder(folders: int) -> Column:
    return F.pmod(F.xxhash64("piece"), F.lit(folders)).cast("int")


def build_search_tables(spark: SparkSession, root: str, store_dir: str | None = None) -> TableStore:
    """Write the search tables of the listings under ``root``.

    They go to ``store_dir``, to ``root`` itself if it is a store, or else to a new
    store.  The search tables of a store are kept until its listings change.
    """
    source = TableStore(spark, root)
    store = TableStore(spark, store_dir or (root if source.version() else new_work_dir(spark, "search")))
    built_from = {"listings": source.commit_info()["tables"].get(LISTING_TABLE)}
    if built_from["listings"] and store.has(PIECES) and store.progress(PIECES) == built_from:
        return store
    listings = listing_table(spark, root)
    slices = LEAST_SLICES + listings.count() // SLICE_ROWS
    shares = [i / slices for i in range(1, slices)]
    bounds = listings.agg(F.percentile_approx(F.unix_micros("updated_at"), shares)).first()[0] or []
    rows = listings.withColumn("row", F.xxhash64("id", _texts())).select("row", *LISTING_COLUMNS)
    runs = F.regexp_extract_all(F.lower(F.array_join(_texts(), "\0")), F.lit(RUNS), 1)
    # Selected before they are exploded, or each piece would work out its listing's row and slice again.
    held = listings.select(F.array_distinct(runs).alias("pieces"), F.xxhash64("id", _texts()).alias("row"), _slice_of(bounds).alias("slice"))
    pieces = held.select(F.explode("pieces").alias("piece"), "row", "slice")
    store.publish({BY_TIME: Dealt(rows, _slice_of(bounds), slices), PIECES: Dealt(pieces, _piece_folder(slices), slices)},
                  {"job": "build_search_tables"}, progress={PIECES: built_from})
    return store


def term_pieces(term: str) -> list[str]:
    """What the payload of any listing that mentions ``term`` must hold.

    Wildcards end a piece.  So do letters beyond ASCII, whose lower case can depend on their neighbours.
    """
    parts = re.split(r"[%_]|[^\x01-\x7f]", term)
    return sorted({part[i:i + PIECE].lower() for part in parts for i in range(len(part) - PIECE + 1)})


def _candidates(store: TableStore, terms: Sequence[str]) -> DataFrame | None:
    """Listings ``(row, slice)`` that hold all pieces of a term; None if a term is too short to have any, or no listing has."""
    pieces = [term_pieces(t) for t in terms]
    if not all(pieces) or not store.folders(PIECES):
        return None
    wanted = store.spark.createDataFrame([(n, p, len(own)) for n, own in enumerate(pieces) for p in own],
                                         "term int, piece string, needed int")
    folders = [r[0] for r in wanted.select(_piece_folder(store.folders(PIECES))).distinct().collect()]
    held = store.read_folders(PIECES, folders, PIECES_SCHEMA).filter(F.col("piece").isin([p for own in pieces for p in own]))
    return (held.join(F.broadcast(wanted), "piece").groupBy("row", "slice", "term")
            .agg(F.count(F.lit(1)).alias("pieces"), F.max("needed").alias("needed"))
            .filter(F.col("pieces") >= F.col("needed")).select("row", "slice").distinct())


def listings_mentioning(store: TableStore, terms: Sequence[str], ignore_case: bool = False) -> DataFrame:
    """Whole listings whose payload mentions any of the terms, with their ``row`` number.

    At most one number per slice comes to the driver, which then leaves out the slices without a candidate.
    """
    found = _candidates(store, terms)
    if found is None:
        rows = store.read(BY_TIME, BY_TIME_SCHEMA)
    else:
        found = found.checkpoint()
        slices = [r["slice"] for r in found.select("slice").distinct().collect()]
        rows = store.read_folders(BY_TIME, slices, BY_TIME_SCHEMA).join(found.select("row"), "row", "left_semi")
    return rows.filter(P.payload_mentions_any(terms, ignore_case))


def newest_listings(store: TableStore, n: int, condition: Column | None = None) -> DataFrame:
    """Listings that include the newest ``n`` that meet the condition, from as few slices as hold them."""
    slices, read = store.folders(BY_TIME), 1
    while True:
        rows = store.read_folders(BY_TIME, range(read), BY_TIME_SCHEMA)
        rows = rows if condition is None else rows.filter(condition)
        if read >= slices or rows.limit(n).count() == n:
            return rows
        read *= 2


def text_search(store: TableStore, terms: Sequence[str], ignore_case: bool = False, negate: bool = False) -> DataFrame:
    """Listings whose payload mentions any term, or none with ``negate``; see ``search.payload_search``."""
    if not terms:
        raise ValueError("terms must not be empty")
    hits = listings_mentioning(store, terms, ignore_case)
    if negate:
        hits = store.read(BY_TIME, BY_TIME_SCHEMA).select("row", "id", "listing_key").join(hits.select("row"), "row", "left_anti")
    return hits.select("id", "listing_key")


def search_page(store: TableStore, featured_agent: str | None = None, limit: int = 50, offset: int = 0, **filters) -> DataFrame:
    """A page of the main search: the featured agent's matches, then the newest; see ``search.search_listings``."""
    others = newest_listings(store, offset + limit, search.search_filter(**filters) & ~search.is_featured(featured_agent))
    if featured_agent is not None:
        others = others.unionByName(listings_mentioning(store, [featured_agent]).filter(search.is_featured(featured_agent)))
    return search.search_listings(others, featured_agent=featured_agent, limit=limit, offset=offset, **filters)


def newest_page(store: TableStore, n: int = 20, agent_id: str | None = None) -> DataFrame:
    """The newest listings, all or one agent's; see ``search.browse_newest``."""
    rows = newest_listings(store, n) if agent_id is None else listings_mentioning(store, [agent_id])
    return search.browse_newest(rows, n, agent_id)


def featured_page(store: TableStore, agent_id: str, n: int = 6) -> DataFrame:
    """The agent's listings, then the newest others; see ``search.featured_listings``."""
    own = F.coalesce(P.raw("LIST_AGENT") == agent_id, F.lit(False))
    rows = newest_listings(store, n, ~own).unionByName(listings_mentioning(store, [agent_id]).filter(own))
    return search.featured_listings(rows, agent_id, n)


def indexed_text_search(spark: SparkSession, root: str, terms: Sequence[str] | None = None, ignore_case: bool = False,
                        negate: bool = False, store_dir: str | None = None) -> DataFrame:
    """Find listings by text with the search tables; by default those that mention the featured agent's id."""
    terms = terms or [search.busiest_agent(listing_table(spark, root))]
    return text_search(build_search_tables(spark, root, store_dir), terms, ignore_case, negate)


def newest_search_page(spark: SparkSession, root: str, featured_agent: str | None = None, limit: int = 50, offset: int = 0,
                       store_dir: str | None = None, **filters) -> DataFrame:
    """One page of the main search with the search tables, featured agent first, newest next."""
    agent = featured_agent or search.busiest_agent(listing_table(spark, root))
    return search_page(build_search_tables(spark, root, store_dir), agent, limit, offset, **filters)
