-- Line and defect counts per landed (snapshot, file).
WITH copies AS (SELECT snapshot_id, file_name, line_no, count(*) AS copies FROM feed_rows GROUP BY ALL),
u AS (SELECT DISTINCT ON (snapshot_id, file_name, line_no) * FROM feed_rows ORDER BY snapshot_id, file_name, line_no, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST),
k AS (SELECT snapshot_id, list_no, count(*) AS key_lines FROM u WHERE NOT (list_no IS NULL OR regexp_replace(list_no, '^\s+|\s+$', '', 'g') = '') GROUP BY ALL),
filled AS (SELECT snapshot_id, file_name, bool_or(list_no IS NOT NULL) AS f_list_no, bool_or(list_price IS NOT NULL) AS f_list_price, bool_or(street_number IS NOT NULL) AS f_street_number, bool_or(street_name IS NOT NULL) AS f_street_name, bool_or(town_num IS NOT NULL) AS f_town_num, bool_or(city IS NOT NULL) AS f_city, bool_or(state IS NOT NULL) AS f_state, bool_or(zip_code IS NOT NULL) AS f_zip_code, bool_or(no_bedrooms IS NOT NULL) AS f_no_bedrooms, bool_or(no_full_baths IS NOT NULL) AS f_no_full_baths, bool_or(square_feet IS NOT NULL) AS f_square_feet, bool_or(status IS NOT NULL) AS f_status, bool_or(list_agent IS NOT NULL) AS f_list_agent, bool_or(list_agent_name IS NOT NULL) AS f_list_agent_name, bool_or(remarks IS NOT NULL) AS f_remarks, bool_or(latitude IS NOT NULL) AS f_latitude, bool_or(longitude IS NOT NULL) AS f_longitude, bool_or(property_type IS NOT NULL) AS f_property_type FROM u GROUP BY ALL),
per AS (SELECT u.*, k.key_lines, c.copies, f.* EXCLUDE (snapshot_id, file_name) FROM u
        JOIN filled f USING (snapshot_id, file_name) JOIN copies c USING (snapshot_id, file_name, line_no)
        LEFT JOIN k USING (snapshot_id, list_no)),
stats AS (SELECT snapshot_id, file_name, count(*) AS lines, count(*) FILTER (WHERE (list_no IS NULL OR regexp_replace(list_no, '^\s+|\s+$', '', 'g') = '')) AS no_key,
  count(*) FILTER (WHERE NOT (list_no IS NULL OR regexp_replace(list_no, '^\s+|\s+$', '', 'g') = '') AND coalesce(key_lines, 0) > 1) AS repeated_key,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false)) AS bad_price,
  count(*) FILTER (WHERE (list_no IS NULL AND f_list_no) OR (list_price IS NULL AND f_list_price) OR (street_number IS NULL AND f_street_number) OR (street_name IS NULL AND f_street_name) OR (town_num IS NULL AND f_town_num) OR (city IS NULL AND f_city) OR (state IS NULL AND f_state) OR (zip_code IS NULL AND f_zip_code) OR (no_bedrooms IS NULL AND f_no_bedrooms) OR (no_full_baths IS NULL AND f_no_full_baths) OR (square_feet IS NULL AND f_square_feet) OR (status IS NULL AND f_status) OR (list_agent IS NULL AND f_list_agent) OR (list_agent_name IS NULL AND f_list_agent_name) OR (remarks IS NULL AND f_remarks) OR (latitude IS NULL AND f_latitude) OR (longitude IS NULL AND f_longitude) OR (property_type IS NULL AND f_property_type)) AS short_lines,
  count(*) FILTER (WHERE NOT coalesce(status IN ('ACT','CTG','NEW','PCG','BOM','EXT','RAC','SOLD','SLD'), false)) AS unmapped_status,
  count(*) FILTER (WHERE copies > 1) AS replayed
  FROM per GROUP BY ALL),
files AS (SELECT DISTINCT snapshot_id, file_name FROM feed_files),
complete AS (SELECT snapshot_id, bool_or(marker_at IS NOT NULL) AS complete FROM feed_files GROUP BY 1)
SELECT f.snapshot_id, f.file_name, coalesce(lines, 0) AS lines, coalesce(no_key, 0) AS no_key,
  coalesce(repeated_key, 0) AS repeated_key, coalesce(bad_price, 0) AS bad_price, coalesce(short_lines, 0) AS short_lines,
  coalesce(unmapped_status, 0) AS unmapped_status, coalesce(replayed, 0) AS replayed, c.complete
FROM files f LEFT JOIN stats s ON s.snapshot_id = f.snapshot_id AND s.file_name = f.file_name
JOIN complete c ON c.snapshot_id = f.snapshot_id
