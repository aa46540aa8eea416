-- Upsert of the newest marked snapshot: matched rows replaced, new keys numbered after the largest id.
WITH b AS (SELECT list_no, coalesce(list_price, '') AS price, coalesce(status, '') AS status FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> '' QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1)
SELECT l.id, l.listing_key, CASE WHEN b.list_no IS NOT NULL THEN b.status ELSE l.listingstatus END AS listingstatus,
  CASE WHEN b.list_no IS NOT NULL THEN b.price ELSE l.listprice END AS listprice,
  CASE WHEN b.list_no IS NOT NULL THEN (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) ELSE l.updated_at END AS updated_at
FROM listing_docs l LEFT JOIN b ON b.list_no = l.listing_key
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM listing_docs) + row_number() OVER (ORDER BY list_no) AS id, list_no, status, price, (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) FROM (SELECT * FROM b WHERE list_no NOT IN (SELECT listing_key FROM listing_docs WHERE listing_key IS NOT NULL))
