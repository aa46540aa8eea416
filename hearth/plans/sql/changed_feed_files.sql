-- Files of the newest marked snapshot that differ from the previous marked snapshot.
WITH fs AS (SELECT DISTINCT file_name FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND outcome = 'ok'),
fp AS (SELECT DISTINCT file_name FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL AND snapshot_id < (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) AND outcome = 'ok'),
ls AS (SELECT DISTINCT file_name, line_no, list_no, list_price, street_number, street_name, town_num, city, state, zip_code, no_bedrooms, no_full_baths, square_feet, status, list_agent, list_agent_name, remarks, latitude, longitude, property_type FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND file_name IN (SELECT file_name FROM fs)),
lp AS (SELECT DISTINCT file_name, line_no, list_no, list_price, street_number, street_name, town_num, city, state, zip_code, no_bedrooms, no_full_baths, square_feet, status, list_agent, list_agent_name, remarks, latitude, longitude, property_type FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL AND snapshot_id < (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) AND file_name IN (SELECT file_name FROM fp)),
diff AS (SELECT file_name FROM (SELECT * FROM ls EXCEPT SELECT * FROM lp)
         UNION SELECT file_name FROM (SELECT * FROM lp EXCEPT SELECT * FROM ls)),
changed AS (SELECT file_name, file_name NOT IN (SELECT file_name FROM fp) OR file_name IN (SELECT file_name FROM diff) AS changed
            FROM fs)
SELECT c.file_name, (SELECT count(DISTINCT line_no) FROM ls WHERE ls.file_name = c.file_name) AS lines, c.changed FROM changed c
