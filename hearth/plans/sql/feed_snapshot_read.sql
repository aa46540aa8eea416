-- Landed-ok lines of the newest marked snapshot as text, replays once.
WITH u AS (SELECT DISTINCT ON (file_name, line_no) * FROM feed_rows
           WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND file_name IN (SELECT file_name FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND outcome = 'ok') ORDER BY file_name, line_no, list_no DESC NULLS LAST, list_price DESC NULLS LAST, street_number DESC NULLS LAST, street_name DESC NULLS LAST, town_num DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, no_bedrooms DESC NULLS LAST, no_full_baths DESC NULLS LAST, square_feet DESC NULLS LAST, status DESC NULLS LAST, list_agent DESC NULLS LAST, list_agent_name DESC NULLS LAST, remarks DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, property_type DESC NULLS LAST)
SELECT file_name, line_no, coalesce(list_no, '') AS list_no, coalesce(list_price, '') AS list_price, coalesce(street_number, '') AS street_number, coalesce(street_name, '') AS street_name, coalesce(town_num, '') AS town_num, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip_code, '') AS zip_code, coalesce(no_bedrooms, '') AS no_bedrooms, coalesce(no_full_baths, '') AS no_full_baths, coalesce(square_feet, '') AS square_feet, coalesce(status, '') AS status, coalesce(list_agent, '') AS list_agent, coalesce(list_agent_name, '') AS list_agent_name, coalesce(remarks, '') AS remarks, coalesce(latitude, '') AS latitude, coalesce(longitude, '') AS longitude, coalesce(property_type, '') AS property_type FROM u
