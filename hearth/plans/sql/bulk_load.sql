-- Initial flat load of the newest marked snapshot, skipped while real listings exist.
WITH guard AS (SELECT count(*) > 0 AS has_real FROM listing_docs
               WHERE NOT starts_with(listing_key, 'MA') AND NOT starts_with(listing_key, 'TEST')),
b AS (SELECT list_no, coalesce(list_price, '') AS price, coalesce(status, '') AS status FROM feed_rows
      WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> '' QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) ASC, line_no ASC, list_no ASC NULLS FIRST, list_price ASC NULLS FIRST, street_number ASC NULLS FIRST, street_name ASC NULLS FIRST, town_num ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip_code ASC NULLS FIRST, no_bedrooms ASC NULLS FIRST, no_full_baths ASC NULLS FIRST, square_feet ASC NULLS FIRST, status ASC NULLS FIRST, list_agent ASC NULLS FIRST, list_agent_name ASC NULLS FIRST, remarks ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, property_type ASC NULLS FIRST) = 1)
SELECT id, listing_key, listingstatus, listprice, updated_at FROM listing_docs WHERE (SELECT has_real FROM guard)
UNION ALL
SELECT l.id, l.listing_key, CASE WHEN b.list_no IS NOT NULL THEN b.status ELSE l.listingstatus END,
  CASE WHEN b.list_no IS NOT NULL THEN b.price ELSE l.listprice END,
  CASE WHEN b.list_no IS NOT NULL THEN (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) ELSE l.updated_at END
FROM listing_docs l LEFT JOIN b ON b.list_no = l.listing_key WHERE NOT (SELECT has_real FROM guard)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM listing_docs) + row_number() OVER (ORDER BY list_no), list_no, status, price, (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) FROM (SELECT * FROM b WHERE list_no NOT IN (SELECT listing_key FROM listing_docs WHERE listing_key IS NOT NULL)) WHERE NOT (SELECT has_real FROM guard)
