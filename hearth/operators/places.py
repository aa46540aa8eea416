"""Listings by place: inside drawn neighborhoods, and nearest comparable ones.

Both searches meet points through grid cells with equality joins, so no listing is
compared with all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.status import SALE_CODES
from hearth.functions.text import is_plain_decimal, plain_decimal, strip

EARTH_RADIUS_KM = 6371.0
POLYGON_SCHEMA = "type string, coordinates array<array<array<double>>>"


def decimal_number(c: Column) -> Column:
    """Trimmed text as a double when it is a plain decimal, else NULL."""
    return F.when(is_plain_decimal(c), strip(c).try_cast("double"))


def located(lines: DataFrame) -> DataFrame:
    """Feed lines with ``lat`` and ``lon``; lines without usable coordinates are left out."""
    return (lines.withColumn("lat", decimal_number(F.col("latitude"))).withColumn("lon", decimal_number(F.col("longitude")))
            .filter((F.col("lat") != 0) & (F.col("lon") != 0)))


def neighborhood_rings(neighborhoods: DataFrame) -> DataFrame:
    """Outer ring of every neighborhood drawn as a polygon, with the grid cells its bounding box touches.

    The cell size is the power of two that just exceeds the box, so a ring of any size touches at most four cells.
    """
    shape = F.from_json("geojson", POLYGON_SCHEMA)
    rings = (neighborhoods.select(F.col("id").alias("neighborhood_id"), shape.alias("s"))
             .filter(F.col("s.type") == "Polygon")
             .select("neighborhood_id", F.get("s.coordinates", F.lit(0)).alias("ring"))
             .filter(F.size("ring") >= 3))

    def bound(pick, axis: int) -> Column:
        return pick(F.transform("ring", lambda p: F.get(p, F.lit(axis))))

    boxes = rings.select("*", bound(F.array_min, 0).alias("x0"), bound(F.array_max, 0).alias("x1"),
                         bound(F.array_min, 1).alias("y0"), bound(F.array_max, 1).alias("y1"))
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(1e-4))
    sized = boxes.withColumn("level", F.ceil(F.log2(extent)).cast("int"))
    size = F.pow(F.lit(2.0), F.col("level"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    return (sized.filter(F.col("level").isNotNull()).withColumn("cx", cells("x0", "x1")).withColumn("cy", cells("y0", "y1"))
            .select("neighborhood_id", "ring", "level", "cx", "cy"))


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """The point lies inside the ring: a ray from it crosses the ring's edges an odd number of times."""
    def at(p: Column, axis: int) -> Column:
        return F.get(p, F.lit(axis))

    def crossed(p: Column, i: Column) -> Column:
        q = F.get(ring, (i + 1) % F.size(ring))
        where = at(p, 0) + F.try_divide((at(q, 0) - at(p, 0)) * (y - at(p, 1)), at(q, 1) - at(p, 1))
        return F.coalesce(((at(p, 1) > y) != (at(q, 1) > y)) & (x < where), F.lit(False))

    return F.size(F.filter(F.transform(ring, crossed), lambda hit: hit)) % 2 == 1


def neighborhood_listings(lines: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """(neighborhood_id, list_no) for every located line inside a neighborhood."""
    rings = neighborhood_rings(neighborhoods)
    # one row per power of two in use: a few dozen at most between a house and the globe
    levels = [r["level"] for r in rings.select("level").distinct().collect()]
    if not levels:
        return rings.select("neighborhood_id", F.lit("").alias("list_no"))
    size = F.pow(F.lit(2.0), F.col("level"))
    points = (located(lines).select("list_no", "lat", "lon", F.explode(F.array(*map(F.lit, levels))).alias("level"))
              .withColumn("cx", F.floor(F.col("lon") / size)).withColumn("cy", F.floor(F.col("lat") / size)))
    return (points.join(rings, ["level", "cx", "cy"]).filter(inside_ring(F.col("ring"), F.col("lon"), F.col("lat")))
            .select("neighborhood_id", "list_no"))


def contact_area_listings(current: DataFrame, before: DataFrame | None, neighborhoods: DataFrame, links: DataFrame,
                          contacts: DataFrame) -> DataFrame:
    """Per contact, unsold listings inside the neighborhoods linked to them: new, cheaper or the same as before.

    ``current`` and ``before`` hold one line per key of two snapshots; without an earlier one everything is new.
    """
    lines = current.filter(~F.coalesce(strip(F.col("status")).isin("SOLD", "SLD"), F.lit(False)))
    price = plain_decimal(F.col("list_price"))
    earlier = (before if before is not None else current.limit(0)).select(
        "list_no", price.alias("old_price"), F.lit(True).alias("known"))
    change = (F.when(F.col("known").isNull(), "new").when(F.col("price") < F.col("old_price"), "cheaper").otherwise("same"))
    held = (neighborhood_listings(lines, neighborhoods).join(lines.select("list_no", price.alias("price")), "list_no")
            .join(earlier, "list_no", "left").select("neighborhood_id", "list_no", change.alias("change")))
    linked = (links.select("contact_id", "neighborhood_id").distinct()
              .join(contacts.select(F.col("id").alias("contact_id")), "contact_id", "left_semi"))
    return (linked.join(held, "neighborhood_id").groupBy("contact_id", F.col("list_no").alias("listing_key"))
            .agg(F.count(F.lit(1)).alias("areas"), F.first("change").alias("change")))


def comparable_listings(lines: DataFrame, n: int = 5, within_km: float = 5.0) -> DataFrame:
    """The ``n`` nearest priced sale listings of the same property type, for every such listing.

    Points on the sphere fall into cubes.  Whatever lies within a cube's side of a listing is in its own or
    a touching cube, so a listing with ``n`` neighbors that close is settled; the others look again in wider
    cubes, up to ``within_km``.  Crowded towns are thereby settled in small cubes.  Of the listings at one
    point only the first ``n + 1`` by key can be anyone's comparables, so the rest are not searched for.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    area, price = decimal_number(F.col("square_feet")), decimal_number(F.col("list_price"))
    priced = (located(lines.filter(F.col("status").isin(SALE_CODES) & F.col("property_type").isNotNull()))
              .withColumn("price", price).withColumn("area", area).filter((F.col("price") > 0) & (F.col("area") > 0)))
    points = priced.select(
        F.col("list_no").alias("listing_key"), "property_type", lat.alias("lat"), lon.alias("lon"),
        (F.col("price") / F.col("area")).alias("price_per_sqft"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z")).checkpoint()
    spot = Window.partitionBy("property_type", "lat", "lon").orderBy("listing_key")
    targets = points.withColumn("_nth", F.row_number().over(spot)).filter(F.col("_nth") <= n + 1)

    pending, settled = points, []
    for reach in (within_km / 16, within_km / 4, within_km):
        cube = {f"c{a}": F.floor(F.col(a) / reach) for a in "xyz"}
        around = pending.select("listing_key", "property_type", "lat", "lon", *[c.alias(k) for k, c in cube.items()])
        for k in cube:
            around = around.withColumn(k, F.explode(F.sequence(F.col(k) - 1, F.col(k) + 1)))
        others = targets.select("property_type", *[c.alias(k) for k, c in cube.items()],
                                F.col("listing_key").alias("comparable_key"), F.col("lat").alias("lat2"),
                                F.col("lon").alias("lon2"), "price_per_sqft")
        half = (F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), F.lit(2.0))
                + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), F.lit(2.0)))
        near = (around.join(others, ["property_type", *cube]).filter(F.col("listing_key") != F.col("comparable_key"))
                .withColumn("distance_km", 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
                .filter(F.col("distance_km") <= reach))
        nearest = Window.partitionBy("listing_key").orderBy("distance_km", "comparable_key")
        ranked = (near.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= n)
                  .select("listing_key", "rank", "comparable_key", "distance_km", "price_per_sqft").checkpoint())
        if reach == within_km:
            settled.append(ranked)
        else:
            full = ranked.filter(F.col("rank") == n).select("listing_key")
            settled.append(ranked.join(full, "listing_key", "left_semi"))
            pending = pending.join(full, "listing_key", "left_anti")
    return reduce(DataFrame.unionByName, settled)
