"""Listing status codes and the front-end categories they map to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed status codes per front-end category (codes are case-sensitive).
SALE_CODES = ["ACT", "CTG", "NEW", "PCG", "BOM", "EXT"]
RENT_CODES = ["RAC"]
SOLD_CODE = "SOLD"
# Codes a loader knows: the categorised ones plus the alternative sold code.
KNOWN_CODES = SALE_CODES + RENT_CODES + ["SOLD", "SLD"]
CATEGORISED_CODES = SALE_CODES + RENT_CODES + [SOLD_CODE]

FOR_SALE, FOR_RENT, SOLD, UNKNOWN = "For Sale", "For Rent", "Sold", "Unknown"


def category(status: Column) -> Column:
    """For Sale / For Rent / Sold from the exact code; anything else is Unknown."""
    return (
        F.when(status.isin(SALE_CODES), F.lit(FOR_SALE))
        .when(status.isin(RENT_CODES), F.lit(FOR_RENT))
        .when(status == SOLD_CODE, F.lit(SOLD))
        .otherwise(F.lit(UNKNOWN))
    )


def is_not_sold(status: Column) -> Column:
    """Status is not exactly SOLD; a NULL status is not sold."""
    return ~F.coalesce(status == SOLD_CODE, F.lit(False))
