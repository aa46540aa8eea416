-- Every key of the newest marked snapshot or the table: create, update, mark_sold or unchanged.
WITH inc AS (SELECT list_no AS listing_key, list_price, status, file_name FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> '' QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY coalesce(nullif(list_position(['idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt'], file_name), 0), 9) DESC, line_no DESC, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) = 1),
ex AS (SELECT listing_key, data['ListPrice'] AS e_price, data['ListingStatus'] AS e_pstatus, listingstatus AS e_status,
             data['_file_source'] AS e_source FROM listing_docs WHERE listing_key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC NULLS LAST, id DESC) = 1),
j AS (SELECT coalesce(i.listing_key, e.listing_key) AS listing_key, i.listing_key IS NOT NULL AS has_in,
        e.listing_key IS NOT NULL AS has_ex, (regexp_replace(coalesce(i.list_price, ''), '^\s+|\s+$', '', 'g') <> regexp_replace(coalesce(e.e_price, ''), '^\s+|\s+$', '', 'g') OR regexp_replace(coalesce(i.status, ''), '^\s+|\s+$', '', 'g') <> regexp_replace(coalesce(e.e_pstatus, ''), '^\s+|\s+$', '', 'g') OR regexp_replace(coalesce(i.status, ''), '^\s+|\s+$', '', 'g') <> regexp_replace(coalesce(e.e_status, ''), '^\s+|\s+$', '', 'g')) AS differs, i.list_price, i.status
      FROM inc i FULL OUTER JOIN ex e ON i.listing_key = e.listing_key),
o AS (SELECT *, CASE WHEN NOT has_ex THEN 'create' WHEN NOT has_in THEN 'mark_sold' WHEN differs THEN 'update'
                     ELSE 'unchanged' END AS op FROM j)
SELECT listing_key, op, CASE WHEN op IN ('create', 'update') THEN list_price END AS list_price,
  CASE WHEN op IN ('create', 'update') THEN status END AS status FROM o
