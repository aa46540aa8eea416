-- Lines of the newest marked snapshot a loader must not apply, with the first failing rule.
WITH u AS (SELECT DISTINCT ON (file_name, line_no) * FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) ORDER BY file_name, line_no, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST),
last AS (SELECT list_no, file_name AS lf, line_no AS ll FROM u WHERE NOT (list_no IS NULL OR regexp_replace(list_no, '^\s+|\s+$', '', 'g') = '') QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
t AS (SELECT u.*, last.lf, last.ll FROM u LEFT JOIN last ON u.list_no = last.list_no),
r AS (SELECT file_name, line_no, list_no, list_price,
  CASE WHEN (list_no IS NULL OR regexp_replace(list_no, '^\s+|\s+$', '', 'g') = '') THEN 'no_key'
       WHEN NOT coalesce(file_name = lf AND line_no = ll, false) THEN 'duplicate_key'
       WHEN NOT (list_price IS NULL OR regexp_replace(list_price, '^\s+|\s+$', '', 'g') = '')
            AND NOT coalesce(regexp_matches(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) THEN 'bad_price' END AS reason
  FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
