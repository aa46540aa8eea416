-- Per town and category of the newest marked snapshot: count and price range.
WITH st AS (SELECT * FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> '' QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
p AS (SELECT town_num, CASE WHEN status IN ('ACT','CTG','NEW','PCG','BOM','EXT') THEN 'For Sale' WHEN status = 'RAC' THEN 'For Rent' WHEN status = 'SOLD' THEN 'Sold' ELSE 'Unknown' END AS category, (CASE WHEN regexp_matches(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(list_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) AS price FROM st)
SELECT town_num, category, count(*) AS listings, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
  avg(CAST(price AS DOUBLE)) AS avg_price FROM p GROUP BY 1, 2
