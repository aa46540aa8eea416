-- First line of every key of the newest marked snapshot, file order then line order.
SELECT list_no, file_name, line_no, list_price, status FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> ''
QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) ASC, line_no ASC, list_no ASC NULLS FIRST, list_price ASC NULLS FIRST, street_number ASC NULLS FIRST, street_name ASC NULLS FIRST, town_num ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip_code ASC NULLS FIRST, no_bedrooms ASC NULLS FIRST, no_full_baths ASC NULLS FIRST, square_feet ASC NULLS FIRST, status ASC NULLS FIRST, list_agent ASC NULLS FIRST, list_agent_name ASC NULLS FIRST, remarks ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, property_type ASC NULLS FIRST) = 1
