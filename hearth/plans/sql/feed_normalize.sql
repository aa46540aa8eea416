-- Canonical fields of the keyed lines of the newest marked snapshot.
SELECT file_name, line_no, coalesce(list_no, '') AS listing_key, coalesce(list_no, '') AS listing_id, coalesce(list_price, '') AS list_price,
  coalesce(street_name, '') AS street_name, coalesce(town_num, '') AS city, 'MA' AS state_or_province, coalesce(zip_code, '') AS postal_code,
  coalesce(no_bedrooms, '') AS bedrooms_total, coalesce(no_full_baths, '') AS bathrooms_total, coalesce(square_feet, '') AS living_area,
  coalesce(status, '') AS listing_status, (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) AS modification_timestamp
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) ORDER BY file_name, line_no, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST) WHERE list_no IS NOT NULL AND list_no <> ''
