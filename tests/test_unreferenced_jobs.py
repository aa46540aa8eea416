"""Jobs without reference SQL, checked against exact computations and by re-running them."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from tests.reference_check import duck

from hearth.plans import copy as copy_jobs
from hearth.plans import crm, feeds, listings
from hearth.sources.store import TableStore
from hearth.streaming.crm_stream import crm_change_stream

FILE_RANK = ("coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt',"
             "'idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9)")


def exact_prices(root):
    con = duck(root)
    rows = con.execute(f"""
        WITH s AS (SELECT max(snapshot_id) AS s FROM feed_files WHERE marker_at IS NOT NULL),
        st AS (SELECT * FROM feed_rows WHERE snapshot_id = (SELECT s FROM s) AND list_no IS NOT NULL AND list_no <> ''
               QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY {FILE_RANK} DESC, line_no DESC,
                 list_price DESC NULLS LAST, status DESC NULLS LAST, street_number DESC NULLS LAST,
                 street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST) = 1)
        SELECT town_num, TRY_CAST(trim(list_price) AS DOUBLE) FROM st
        WHERE status IN ('ACT','CTG','NEW','PCG','BOM','EXT')
          AND regexp_matches(trim(list_price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')""").fetchall()
    out = defaultdict(list)
    for town, price in rows:
        out[town].append(price)
    return {t: sorted(v) for t, v in out.items()}


def test_price_quartiles_are_within_rank_tolerance(spark, sf001):
    exact = exact_prices(sf001)
    got = feeds.price_quantiles_by_town(spark, sf001).collect()
    assert {r["town_num"] for r in got} == set(exact)
    for r in got:
        prices = exact[r["town_num"]]
        n = len(prices)
        assert r["listings"] == n
        for q, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (r["town_num"], q, value)
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n), (r["town_num"], q, value)


def test_approximate_census_close_to_exact(spark, sf001, odd):
    for root in (sf001, odd):
        exact = listings.duplicate_summary(spark, root).first()
        approx = listings.approx_duplicate_summary(spark, root).first()
        assert approx["total_rows"] == exact["total_rows"] and approx["null_keys"] == exact["null_keys"]
        for col in ("distinct_keys", "duplicated_keys"):
            assert abs(approx[col] - exact[col]) <= 0.05 * max(exact[col], 1), col
        assert approx["surplus_rows"] == approx["total_rows"] - approx["null_keys"] - approx["distinct_keys"]


def test_table_copy_is_idempotent(spark, smallest):
    target = tempfile.mkdtemp(prefix="hearth-copy-test-")
    first = {r["table_name"]: (r["copied"], r["target_rows"]) for r in copy_jobs.table_copy(spark, smallest, target).collect()}
    second = {r["table_name"]: (r["copied"], r["target_rows"]) for r in copy_jobs.table_copy(spark, smallest, target).collect()}
    assert all(copied == rows for copied, rows in first.values())
    assert {t: (0, rows) for t, (_, rows) in first.items()} == second
    docs = spark.read.parquet(f"{target}/listing_docs")
    assert dict(docs.dtypes)["data"] == "string"


def test_crm_stream_equals_batch_and_restarts(spark, smallest):
    batch = {(r["target"], r["op"]): (r["accepted"], r["rejected"]) for r in crm.crm_request_batch(spark, smallest).collect()}
    store_dir = tempfile.mkdtemp(prefix="hearth-crm-stream-test-")
    streamed = {(r["target"], r["op"]): (r["accepted"], r["rejected"])
                for r in crm_change_stream(spark, smallest, store_dir=store_dir).collect()}
    assert streamed == batch
    version = TableStore(spark, store_dir).version()
    again = {(r["target"], r["op"]): (r["accepted"], r["rejected"])
             for r in crm_change_stream(spark, smallest, store_dir=store_dir).collect()}
    assert again == batch and TableStore(spark, store_dir).version() == version
