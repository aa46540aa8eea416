-- Intervals of unchanged price and status per key across marked snapshots.
WITH m AS (SELECT DISTINCT snapshot_id FROM feed_files WHERE marker_at IS NOT NULL),
st AS (SELECT * FROM feed_rows WHERE snapshot_id IN (SELECT snapshot_id FROM m) AND list_no IS NOT NULL AND list_no <> ''
       QUALIFY row_number() OVER (PARTITION BY snapshot_id, list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
ix AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) - 1 AS idx FROM m),
r AS (SELECT st.list_no AS listing_key, st.snapshot_id, ix.idx, regexp_replace(st.list_price, '^\s+|\s+$', '', 'g') AS list_price,
        regexp_replace(st.status, '^\s+|\s+$', '', 'g') AS status FROM st JOIN ix ON ix.snapshot_id = st.snapshot_id),
f AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                       OR lag(list_price) OVER w IS DISTINCT FROM list_price
                       OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS starts,
             lead(idx) OVER w AS nxt
      FROM r WINDOW w AS (PARTITION BY listing_key ORDER BY idx)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY listing_key ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM f),
runs AS (SELECT listing_key, run, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
           max(idx) AS last_idx, arg_max_null(nxt, idx) AS after, any_value(list_price) AS list_price,
           any_value(status) AS status FROM g GROUP BY 1, 2)
SELECT listing_key, first_snapshot, last_snapshot, list_price, status,
  CASE WHEN last_idx = (SELECT max(idx) FROM ix) THEN NULL WHEN after = last_idx + 1 THEN 'change' ELSE 'absent' END AS ended_by
FROM runs
