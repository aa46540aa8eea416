"""Listing histories across completed snapshots, and per-town market figures of one snapshot.

Histories work on one row per (snapshot, key) -- the key's last line in that
snapshot -- so a key has at most one row per snapshot and windows partitioned
by key stay small however large the feed grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.status import SALE_CODES, category
from hearth.functions.text import plain_decimal, strip
from hearth.sources.feeds import keyed, last_line_per_key


def snapshot_states(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Last line per (snapshot_id, list_no) among keyed lines, with the given columns or all."""
    return last_line_per_key(keyed(lines), ["snapshot_id", "list_no"], columns)


def town_flow(states: DataFrame, marked: Sequence[int]) -> DataFrame:
    """Per marked snapshot and town: listings there, and those that arrived, returned, left or sold since the one before.

    A key has one row per snapshot, so the window over its stay in a town is short.
    A listing counts as sold when it left and its last status there was a sold code.
    """
    ids, last = F.array(*[F.lit(s).cast("long") for s in sorted(marked)]), len(marked) - 1
    rows = states.select("list_no", "town_num", _index(marked).alias("idx"),
                         F.coalesce(strip(F.col("status")).isin("SOLD", "SLD"), F.lit(False)).alias("is_sold"))
    stay = Window.partitionBy("list_no", "town_num").orderBy("idx")
    before, after = F.lag("idx").over(stay), F.lead("idx").over(stay)
    moves = rows.select("town_num", "idx", "is_sold", before.isNotNull().alias("known"),
                        F.coalesce(before == F.col("idx") - 1, F.lit(False)).alias("stayed"),
                        ((F.col("idx") < last) & F.coalesce(after != F.col("idx") + 1, F.lit(True))).alias("leaves"))

    def event(shift: int, **flags: Column) -> Column:
        names = ("listings", "arrived", "returned", "left_market", "sold")
        return F.struct((F.col("idx") + shift).alias("at"),
                        *[flags.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    present = event(0, listings=F.lit(True), arrived=~F.col("stayed"), returned=~F.col("stayed") & F.col("known"))
    gone = event(1, left_market=F.lit(True), sold=F.col("is_sold"))
    events = moves.select("town_num", F.inline(F.when(F.col("leaves"), F.array(present, gone)).otherwise(F.array(present))))
    counted = events.groupBy("at", "town_num").agg(
        *[F.sum(n).alias(n) for n in ("listings", "arrived", "returned", "left_market", "sold")])
    return counted.select(F.get(ids, F.col("at")).alias("snapshot_id"), "town_num", "listings", "arrived", "returned",
                          "left_market", "sold")


def _index(snapshot_ids: Sequence[int]) -> Column:
    # marked snapshots are few (one per feed day): a literal map id -> position
    pairs = []
    for i, s in enumerate(sorted(snapshot_ids)):
        pairs += [F.lit(s), F.lit(i)]
    return F.create_map(*pairs)[F.col("snapshot_id")]


def lifecycle(states: DataFrame, marked: Sequence[int]) -> DataFrame:
    """First and last marked snapshot of each key, appearances, gaps, whether it left, last status."""
    newest = max(marked)
    ids = F.array(*[F.lit(s) for s in sorted(marked)])
    per_key = states.groupBy(F.col("list_no").alias("listing_key")).agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by(strip(F.col("status")), F.col("snapshot_id")).alias("last_status"))
    span = F.size(F.filter(ids, lambda s: s.between(F.col("first_snapshot"), F.col("last_snapshot"))))
    return per_key.select(
        "listing_key", "first_snapshot", "last_snapshot", F.col("snapshots").cast("long"),
        (span - F.col("snapshots")).cast("long").alias("gaps"),
        (F.col("last_snapshot") < F.lit(newest)).alias("left"), "last_status")


def change_history(states: DataFrame, marked: Sequence[int]) -> DataFrame:
    """One interval per run of consecutive marked snapshots with the same price and status."""
    last_idx = len(marked) - 1
    rows = states.select(
        F.col("list_no").alias("listing_key"), "snapshot_id", _index(marked).alias("idx"),
        strip(F.col("list_price")).alias("list_price"), strip(F.col("status")).alias("status"))
    w = Window.partitionBy("listing_key").orderBy("idx")
    prev_idx, prev_price, prev_status = F.lag("idx").over(w), F.lag("list_price").over(w), F.lag("status").over(w)
    starts = (prev_idx.isNull() | (prev_idx != F.col("idx") - 1)
              | ~prev_price.eqNullSafe(F.col("list_price")) | ~prev_status.eqNullSafe(F.col("status")))
    flagged = rows.select("*", starts.cast("int").alias("_start"), F.lead("idx").over(w).alias("_next"))
    runs = flagged.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy("listing_key", "_run").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
        F.max("idx").alias("_last_idx"), F.max_by("_next", "idx").alias("_after"),
        F.first("list_price").alias("list_price"), F.first("status").alias("status"))
    ended = (F.when(F.col("_last_idx") == last_idx, F.lit(None).cast("string"))
             .when(F.col("_after") == F.col("_last_idx") + 1, F.lit("change"))
             .otherwise(F.lit("absent")))
    return grouped.select("listing_key", "first_snapshot", "last_snapshot", "list_price", "status",
                          ended.alias("ended_by"))


def price_changes(states: DataFrame) -> DataFrame:
    """Every price change between a key's consecutive appearances in marked snapshots."""
    rows = states.select(F.col("list_no").alias("listing_key"), "snapshot_id",
                         plain_decimal(F.col("list_price")).alias("new_price"))
    w = Window.partitionBy("listing_key").orderBy("snapshot_id")
    paired = rows.withColumn("old_price", F.lag("new_price").over(w))
    changed = paired.filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                            & (F.col("old_price") != F.col("new_price")))
    pct = F.when(F.col("old_price") == 0, F.lit(None).cast("double")).otherwise(
        100.0 * (F.col("new_price").cast("double") - F.col("old_price").cast("double"))
        / F.col("old_price").cast("double"))
    return changed.select("listing_key", "snapshot_id", "old_price", "new_price", pct.alias("change_pct"))


def town_market(states: DataFrame) -> DataFrame:
    """Per (town, category): listings, priced listings and price min, max and mean."""
    price = plain_decimal(F.col("list_price"))
    return (states.select("town_num", category(F.col("status")).alias("category"), price.alias("price"))
            .groupBy("town_num", "category").agg(
                F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
                F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                F.avg(F.col("price").cast("double")).alias("avg_price")))


def price_quantiles(states: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per town among for-sale listings with a plain price.

    ``percentile_approx`` merges per-partition sketches (no per-town sort in one
    task); with ``accuracy`` 10,000 a reported quantile's rank is within 0.01% of
    the town's count of the exact rank.
    """
    priced = (states.filter(F.col("status").isin(SALE_CODES))
              .select("town_num", plain_decimal(F.col("list_price")).cast("double").alias("price"))
              .filter(F.col("price").isNotNull()))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("town_num").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("town_num", "listings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def days_on_market(states: DataFrame, markers: DataFrame) -> DataFrame:
    """Days each listing of the newest marked snapshot has been on the market without a break.

    A listing's current run is the unbroken sequence of marked snapshots, up to
    the newest, that contain it; ``listed_since`` is the completion time of the
    run's first snapshot.  Rows are numbered newest first inside each key (a key
    has one row per snapshot, so the window stays small): a row belongs to the
    run while its position plus its age in snapshots equals the newest position.
    """
    marked = [r["snapshot_id"] for r in markers.orderBy("snapshot_id").select("snapshot_id").collect()]
    newest = len(marked) - 1
    times = markers.select(_index(marked).alias("idx"), F.col("marker_at"))
    rows = states.select(F.col("list_no").alias("listing_key"), _index(marked).alias("idx"),
                         strip(F.col("status")).alias("status"), strip(F.col("list_price")).alias("list_price"))
    w = Window.partitionBy("listing_key").orderBy(F.col("idx").desc())
    ranked = rows.withColumn("_rn", F.row_number().over(w)).withColumn("_top", F.max("idx").over(
        Window.partitionBy("listing_key")))
    current = ranked.filter(F.col("_top") == newest)
    per_key = current.groupBy("listing_key").agg(
        F.count_if(F.col("idx") + F.col("_rn") - 1 == newest).alias("_run"),
        F.max_by("status", "idx").alias("status"), F.max_by("list_price", "idx").alias("list_price"))
    # one row per marked snapshot: a bounded broadcast
    start = per_key.withColumn("idx", F.lit(newest) - F.col("_run") + 1).join(F.broadcast(times), "idx")
    last_marker = markers.agg(F.max("marker_at")).first()[0]
    days = F.floor((F.lit(last_marker).cast("timestamp").cast("double") - F.col("marker_at").cast("double")) / 86400)
    return start.select("listing_key", F.col("marker_at").alias("listed_since"), days.cast("long").alias("days_on_market"),
                        "status", "list_price")
