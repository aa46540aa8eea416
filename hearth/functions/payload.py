"""Lookups in the listing payload maps (``data`` and the original feed line ``raw``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.text import like_term


def data_map() -> Column:
    """The payload map column."""
    return F.col("data")


def raw_map() -> Column:
    """The original feed line map column (NULL when absent)."""
    return F.col("raw")


def data(key: str) -> Column:
    """Value of a top-level payload key; NULL when the key is absent."""
    return data_map().getItem(key)


def raw(key: str) -> Column:
    """Value of a feed column in the original feed line; NULL when absent."""
    return raw_map().getItem(key)


def has(m: Column, key: str) -> Column:
    """The map holds the key (even with a NULL value); a NULL map holds nothing."""
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def first_present(m: Column, keys: Sequence[str], default: Column | str | None) -> Column:
    """Value of the first key present in ``m`` (a NULL value counts as present), else default."""
    out = F.lit(default) if not isinstance(default, Column) else default
    for key in reversed(keys):
        out = F.when(has(m, key), m.getItem(key)).otherwise(out)
    return out


def listing_agent() -> Column:
    """Agent id of a listing: data LIST_AGENT_ID, raw LIST_AGENT, then data LIST_AGENT."""
    return F.coalesce(data("LIST_AGENT_ID"), raw("LIST_AGENT"), data("LIST_AGENT"))


def feed_agent() -> Column:
    """Agent id as the feed delivered it: raw LIST_AGENT, else data LIST_AGENT."""
    return F.coalesce(raw("LIST_AGENT"), data("LIST_AGENT"))


def map_mentions(m: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Some single key or value of ``m`` matches the LIKE pattern; NULL map gives false."""
    def match(x: Column) -> Column:
        return x.ilike(pattern) if ignore_case else x.like(pattern)

    hit = F.exists(F.map_keys(m), match) | F.exists(F.map_values(m), lambda v: F.coalesce(match(v), F.lit(False)))
    return F.coalesce(hit, F.lit(False))


def payload_mentions(term: str, ignore_case: bool = False) -> Column:
    """``term`` (LIKE wildcards allowed) occurs in a key or value of ``data`` or ``raw``."""
    pattern = like_term(term)
    return map_mentions(data_map(), pattern, ignore_case) | map_mentions(raw_map(), pattern, ignore_case)


def payload_contains(text: str) -> Column:
    """``text`` occurs as it stands, case-sensitively, in a key or value of ``data`` or ``raw``."""
    def found(m: Column) -> Column:
        hit = F.exists(F.map_keys(m), lambda k: k.contains(text)) | F.exists(
            F.map_values(m), lambda v: F.coalesce(v.contains(text), F.lit(False)))
        return F.coalesce(hit, F.lit(False))

    return found(data_map()) | found(raw_map())


def payload_mentions_any(terms: Sequence[str], ignore_case: bool = False) -> Column:
    """Any of the terms occurs in the payload."""
    out = F.lit(False)
    for term in terms:
        out = out | payload_mentions(term, ignore_case)
    return out
