-- First and last marked snapshot of every key, gaps, and whether it left.
WITH m AS (SELECT DISTINCT snapshot_id FROM feed_files WHERE marker_at IS NOT NULL),
st AS (SELECT * FROM feed_rows WHERE snapshot_id IN (SELECT snapshot_id FROM m) AND list_no IS NOT NULL AND list_no <> ''
       QUALIFY row_number() OVER (PARTITION BY snapshot_id, list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
k AS (SELECT list_no AS listing_key, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
        count(*) AS snapshots, arg_max_null(regexp_replace(status, '^\s+|\s+$', '', 'g'), snapshot_id) AS last_status FROM st GROUP BY 1)
SELECT listing_key, first_snapshot, last_snapshot, snapshots,
  (SELECT count(*) FROM m WHERE m.snapshot_id BETWEEN k.first_snapshot AND k.last_snapshot) - snapshots AS gaps,
  last_snapshot < (SELECT max(snapshot_id) FROM m) AS "left", last_status
FROM k
