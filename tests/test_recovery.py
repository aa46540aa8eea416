"""Failed publishes, literal search texts and duplicate counts over every key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.operators import audit, search
from hearth.session import new_work_dir
from hearth.sources.store import TableStore
from hearth.sources.tables import LISTING_SCHEMA


def test_publish_can_be_repeated_after_a_failure(spark):
    store = TableStore(spark, new_work_dir(spark, "recovery"))
    good = spark.range(5)
    broken = good.select(F.raise_error(F.lit("task lost")).alias("id"))
    assert store.publish({"a": good}) == 1
    with pytest.raises(Exception, match="task lost"):
        store.publish({"a": spark.range(9), "b": broken})
    assert store.version() == 1 and store.read("a").count() == 5
    assert store.publish({"a": spark.range(9), "b": good}) == 2
    assert (store.read("a").count(), store.read("b").count()) == (9, 5)


def test_signs_in_ids_and_streets_are_not_wildcards(spark):
    rows = [{"id": i, "listing_key": str(i), "data": {"LIST_AGENT": agent, "StreetName": street, "StreetNumber": "1"}}
            for i, (agent, street) in enumerate([("A_1", "Elm_St"), ("AB1", "ElmXSt"), ("A%1", "50% Rd"), ("A77771", "500 Rd")])]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    assert audit.agent_portfolio(df, "A_1").first()["keys"] == ["0"]
    assert search.featured_mix(df, "A%1", own=4, other=0).first()["id"] == 2
    assert [r.id for r in search.address_search(df, ["elm_st"], "1").collect()] == [0]
    assert [r.id for r in search.address_search(df, ["50% rd"], "1").collect()] == [2]
