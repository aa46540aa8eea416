-- Days on market of each listing of the newest marked snapshot, over its unbroken run.
WITH m AS (SELECT DISTINCT snapshot_id FROM feed_files WHERE marker_at IS NOT NULL),
st AS (SELECT * FROM feed_rows WHERE snapshot_id IN (SELECT snapshot_id FROM m) AND list_no IS NOT NULL AND list_no <> ''
       QUALIFY row_number() OVER (PARTITION BY snapshot_id, list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
mk AS (SELECT snapshot_id, max(marker_at) AS marker_at, row_number() OVER (ORDER BY snapshot_id) - 1 AS idx
       FROM feed_files WHERE marker_at IS NOT NULL GROUP BY snapshot_id),
r AS (SELECT st.list_no AS listing_key, mk.idx, regexp_replace(st.status, '^\s+|\s+$', '', 'g') AS status, regexp_replace(st.list_price, '^\s+|\s+$', '', 'g') AS list_price,
        row_number() OVER (PARTITION BY st.list_no ORDER BY mk.idx DESC) AS rn,
        max(mk.idx) OVER (PARTITION BY st.list_no) AS top
      FROM st JOIN mk ON mk.snapshot_id = st.snapshot_id),
k AS (SELECT listing_key, count(*) FILTER (WHERE idx + rn - 1 = (SELECT max(idx) FROM mk)) AS run,
        arg_max_null(status, idx) AS status, arg_max_null(list_price, idx) AS list_price
      FROM r WHERE top = (SELECT max(idx) FROM mk) GROUP BY 1)
SELECT k.listing_key, mk.marker_at AS listed_since,
  CAST(floor((epoch((SELECT max(marker_at) FROM mk)) - epoch(mk.marker_at)) / 86400) AS BIGINT) AS days_on_market,
  k.status, k.list_price
FROM k JOIN mk ON mk.idx = (SELECT max(idx) FROM mk) - k.run + 1
