"""Data-quality audits and summaries of the listing table and the sync run log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import payload as P
from hearth.functions.status import CATEGORISED_CODES, FOR_RENT, FOR_SALE, RENT_CODES, SALE_CODES, SOLD, SOLD_CODE
from hearth.functions.text import is_plain_decimal, plain_decimal
from hearth.operators.dedup import dedup_latest
from hearth.operators.ranking import all_ranked, top_ranked
from hearth.operators.search import search_order, status_of

DEFAULT_SAMPLE_PREFIXES = ("MA", "TEST")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table, repeated rows included, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_distribution(listings: DataFrame, field: str = "column") -> DataFrame:
    """Count and percentage per exact status value (NULL a group), largest first."""
    counts = listings.groupBy(status_of(field).alias("status")).agg(F.count(F.lit(1)).alias("rows"))
    # one row per distinct status: the window below runs over that small set only
    total = F.sum("rows").over(Window.partitionBy())
    ranked = counts.withColumn("pct", 100.0 * F.col("rows") / total)
    order = [F.col("rows").desc(), F.col("status").asc_nulls_first()]
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "status", "rows", "pct")


def category_counts(listings: DataFrame, field: str = "column") -> DataFrame:
    """Rows per front-end category, zeros included, plus mapped and unmapped totals (one pass)."""
    s = status_of(field)
    counts = listings.agg(
        F.count_if(F.coalesce(s.isin(SALE_CODES), F.lit(False))).alias("sale"),
        F.count_if(F.coalesce(s.isin(RENT_CODES), F.lit(False))).alias("rent"),
        F.count_if(F.coalesce(s == SOLD_CODE, F.lit(False))).alias("sold"),
        F.count(F.lit(1)).alias("total"))
    rows = F.array(
        F.struct(F.lit(FOR_SALE).alias("category"), F.col("sale").alias("rows")),
        F.struct(F.lit(FOR_RENT).alias("category"), F.col("rent").alias("rows")),
        F.struct(F.lit(SOLD).alias("category"), F.col("sold").alias("rows")),
        F.struct(F.lit("mapped").alias("category"), (F.col("sale") + F.col("rent") + F.col("sold")).alias("rows")),
        F.struct(F.lit("unmapped").alias("category"),
                 (F.col("total") - F.col("sale") - F.col("rent") - F.col("sold")).alias("rows")))
    return counts.select(F.inline(rows))


def status_pairs(listings: DataFrame) -> DataFrame:
    """Rows per (column status, payload status) pair, NULLs as values."""
    return (listings.groupBy(F.col("listingstatus").alias("column_status"),
                             P.data("ListingStatus").alias("payload_status"))
            .agg(F.count(F.lit(1)).alias("rows")))


def status_consistency(listings: DataFrame, top: int | None = 10) -> DataFrame:
    """Status pairs by frequency, with rank."""
    order = [F.col("rows").desc(), F.col("column_status").asc_nulls_first(), F.col("payload_status").asc_nulls_first()]
    pairs = status_pairs(listings)
    ranked = all_ranked(pairs, order) if top is None else top_ranked(pairs, order, top)
    return ranked.select("rank", "column_status", "payload_status", "rows")


def cap_analysis(listings: DataFrame, cap: int = 25_000, featured_agent: str | None = None) -> DataFrame:
    """Status pairs among the first ``cap`` rows of the main search order ('head') and the others ('rest').

    The head is a distributed top-k; the rest is the whole-table count minus the
    head's count per pair, so no offset scan over the sorted table is needed.
    """
    head_rows = listings.orderBy(*search_order(featured_agent)).limit(cap)
    head = status_pairs(head_rows).withColumnRenamed("rows", "head_rows")
    total = status_pairs(listings)
    keys = ["column_status", "payload_status"]
    joined = total.join(head, [total[k].eqNullSafe(head[k]) for k in keys], "left").select(
        *[total[k] for k in keys], total["rows"], F.coalesce(head["head_rows"], F.lit(0)).alias("head_rows"))
    parts = F.array(F.struct(F.lit("head").alias("part"), F.col("head_rows").alias("rows")),
                    F.struct(F.lit("rest").alias("part"), (F.col("rows") - F.col("head_rows")).alias("rows")))
    out = joined.select(*keys, F.inline(parts))
    return out.filter(F.col("rows") > 0).select("part", *keys, "rows")


def sold_rank_position(listings: DataFrame, cap: int = 25_000, featured_agent: str | None = None,
                       among: str = "all") -> DataFrame:
    """Sold rows (status column SOLD) inside the search's first ``cap`` positions and beyond."""
    sold = F.coalesce(F.col("listingstatus") == SOLD_CODE, F.lit(False))
    total_sold = listings.filter(sold).count()
    if among == "all":
        head = listings.orderBy(*search_order(featured_agent)).limit(cap)
        inside = head.filter(sold).count()
    elif among == "sold":
        inside = min(cap, total_sold)
    else:
        raise ValueError("among must be 'all' or 'sold'")
    spark = listings.sparkSession
    return spark.createDataFrame([("In API Results", inside), ("Beyond API Limit", total_sold - inside)],
                                 "bucket string, rows bigint")


def load_histogram(listings: DataFrame, unit: str = "minute") -> DataFrame:
    """Rows per minute (ten busiest) or per second (all, chronological) of ``updated_at``."""
    if unit not in ("minute", "second"):
        raise ValueError("unit must be 'minute' or 'second'")
    buckets = (listings.filter(F.col("updated_at").isNotNull())
               .groupBy(F.date_trunc(unit, "updated_at").alias("bucket"))
               .agg(F.count(F.lit(1)).alias("rows")))
    if unit == "minute":
        ranked = top_ranked(buckets, [F.col("rows").desc(), F.col("bucket").asc()], 10)
    else:
        ranked = all_ranked(buckets, [F.col("bucket").asc()])
    return ranked.select("rank", "bucket", "rows")


def key_kind(key: Column, sample_prefixes: Sequence[str] = DEFAULT_SAMPLE_PREFIXES,
             real_prefixes: Sequence[str] | None = None) -> Column:
    """'sample' by prefix, else 'real' (digits only, or a real prefix), else 'other'."""
    sample = F.lit(False)
    for p in sample_prefixes:
        sample = sample | F.coalesce(key.startswith(p), F.lit(False))
    if real_prefixes is None:
        real = F.coalesce(key.rlike("^[0-9]+$"), F.lit(False))
    else:
        real = F.lit(False)
        for p in real_prefixes:
            real = real | F.coalesce(key.startswith(p), F.lit(False))
    return F.when(sample, "sample").when(real, "real").otherwise("other")


def provenance_counts(listings: DataFrame, sample_prefixes: Sequence[str] = DEFAULT_SAMPLE_PREFIXES,
                      real_prefixes: Sequence[str] | None = None) -> DataFrame:
    """Exactly three rows: sample, real and other listing counts."""
    kind = key_kind(F.col("listing_key"), sample_prefixes, real_prefixes)
    counts = listings.agg(*[F.count_if(kind == k).alias(k) for k in ("sample", "real", "other")])
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k in ("sample", "real", "other")])
    return counts.select(F.inline(rows))


def _not_test(listings: DataFrame) -> DataFrame:
    return listings.filter(~F.coalesce(F.col("listing_key").startswith("TEST"), F.lit(False)))


def top_cities(listings: DataFrame, n: int = 10) -> DataFrame:
    """Busiest (payload City, StateOrProvince) pairs, TEST keys excluded."""
    counts = (_not_test(listings).groupBy(P.data("City").alias("city"), P.data("StateOrProvince").alias("state"))
              .agg(F.count(F.lit(1)).alias("rows")))
    order = [F.col("rows").desc(), F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first()]
    return top_ranked(counts, order, n).select("rank", "city", "state", "rows")


def payload_key_frequency(listings: DataFrame, n: int = 15) -> DataFrame:
    """Rows carrying each top-level payload key; a raw feed line counts as key '_raw_data'."""
    keys = F.concat(F.coalesce(F.map_keys(P.data_map()), F.array().cast("array<string>")),
                    F.when(P.raw_map().isNotNull(), F.array(F.lit("_raw_data"))).otherwise(F.array().cast("array<string>")))
    counts = (_not_test(listings).select(F.explode(keys).alias("payload_key"))
              .groupBy("payload_key").agg(F.count(F.lit(1)).alias("rows")))
    return top_ranked(counts, [F.col("rows").desc(), F.col("payload_key").asc()], n).select(
        "rank", "payload_key", "rows")


def agent_portfolio(listings: DataFrame, agent_id: str) -> DataFrame:
    """Rows mentioning the agent anywhere in the payload, per property type, with sorted keys."""
    ptype = F.coalesce(P.raw("PROPERTY_TYPE"), P.data("PROPERTY_TYPE"), F.lit("Unknown"))
    return (listings.filter(P.payload_contains(agent_id))
            .groupBy(ptype.alias("property_type"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("listing_key")).alias("keys")))


def profile_fields(listings: DataFrame, name_contains: str = "status") -> DataFrame:
    """Non-NULL value counts of every column and payload key whose name contains the text."""
    needle = name_contains.lower()
    parts = []
    for c in listings.columns:
        if needle in c.lower() and c not in ("data", "raw"):
            parts.append(listings.select(F.lit(f"column.{c}").alias("field"), F.col(c).cast("string").alias("value")))
    for name, m in (("data", P.data_map()), ("raw", P.raw_map())):
        picked = F.map_filter(m, lambda k, v: F.lower(k).contains(needle) & v.isNotNull())
        parts.append(listings.select(F.explode(picked).alias("key", "value"))
                     .select(F.concat(F.lit(f"{name}."), F.col("key")).alias("field"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def run_stats(runs: DataFrame, last: int = 50) -> DataFrame:
    """Totals, last success and failure, and mean duration of successes among the last runs."""
    ok, failed = F.col("status") == "success", F.col("status") == "failed"
    recent = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(last)
    mean = recent.filter(ok & F.col("duration").isNotNull()).agg(F.avg("duration").alias("m")).first()["m"]
    return runs.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(ok).alias("successful"),
        F.count_if(failed).alias("failed"),
        F.max(F.when(ok, F.col("started_at"))).alias("last_success"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_failure"),
    ).withColumn("mean_success_duration", F.lit(mean).cast("double"))


def _key_counts(listings: DataFrame) -> DataFrame:
    return listings.groupBy("listing_key").agg(F.count(F.lit(1)).alias("n"))


def quality_audit(listings: DataFrame) -> DataFrame:
    """One-row scorecard: duplicates, status and price consistency, layout and parse problems."""
    per_row = listings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("listing_key").isNull()).alias("null_keys"),
        F.count_if(~F.col("listingstatus").eqNullSafe(P.data("ListingStatus"))).alias("status_mismatch"),
        F.count_if(~F.coalesce(F.col("listingstatus").isin(CATEGORISED_CODES), F.lit(False))).alias("unmapped_status"),
        F.count_if(~F.col("listprice").eqNullSafe(P.data("ListPrice"))).alias("stale_price"),
        F.count_if(P.raw_map().isNull()).alias("no_raw"),
        F.count_if(~is_plain_decimal(P.data("ListPrice"))).alias("bad_price"),
    )
    dup = (_key_counts(listings).filter(F.col("listing_key").isNotNull() & (F.col("n") > 1))
           .agg(F.count(F.lit(1)).alias("duplicated_keys"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))).first()
    return per_row.select(
        "total_rows", "null_keys",
        F.lit(dup["duplicated_keys"]).cast("long").alias("duplicated_keys"),
        F.lit(dup["surplus_rows"]).cast("long").alias("surplus_rows"),
        "status_mismatch", "unmapped_status", "stale_price", "no_raw", "bad_price")



def agent_inventory(listings: DataFrame) -> DataFrame:
    """Per agent, current listings by category and the mean asking price of those for sale.

    Current listings are each non-NULL key's newest row (newest update, then
    largest id), chosen with a grouped ``max_by``; the agent is the feed's
    LIST_AGENT (raw line first, then payload), NULL forming its own group.
    """
    # Only what the counts need goes through the choice, not whole payloads.
    current = dedup_latest(listings.filter(F.col("listing_key").isNotNull()).select(
        "id", "listing_key", "updated_at", "listingstatus", P.feed_agent().alias("agent"), P.data("ListPrice").alias("price")))
    s = F.col("listingstatus")
    sale = F.coalesce(s.isin(SALE_CODES), F.lit(False))
    rent = F.coalesce(s.isin(RENT_CODES), F.lit(False))
    sold = F.coalesce(s == SOLD_CODE, F.lit(False))
    return (current.select("agent", sale.alias("_sale"), rent.alias("_rent"), sold.alias("_sold"),
                           plain_decimal(F.col("price")).cast("double").alias("_price"))
            .groupBy("agent").agg(
                F.count_if("_sale").alias("for_sale"), F.count_if("_rent").alias("for_rent"),
                F.count_if("_sold").alias("sold"),
                F.count_if(~(F.col("_sale") | F.col("_rent") | F.col("_sold"))).alias("other"),
                F.avg(F.when(F.col("_sale"), F.col("_price"))).alias("avg_sale_price")))
