-- Price changes between consecutive appearances of a key in marked snapshots.
WITH m AS (SELECT DISTINCT snapshot_id FROM feed_files WHERE marker_at IS NOT NULL),
st AS (SELECT * FROM feed_rows WHERE snapshot_id IN (SELECT snapshot_id FROM m) AND list_no IS NOT NULL AND list_no <> ''
       QUALIFY row_number() OVER (PARTITION BY snapshot_id, list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
p AS (SELECT list_no AS listing_key, snapshot_id, (CASE WHEN regexp_matches(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(list_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) AS new_price FROM st),
q AS (SELECT *, lag(new_price) OVER (PARTITION BY listing_key ORDER BY snapshot_id) AS old_price FROM p)
SELECT listing_key, snapshot_id, old_price, new_price,
  CASE WHEN old_price = 0 THEN NULL
       ELSE 100.0 * (CAST(new_price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) END AS change_pct
FROM q WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
