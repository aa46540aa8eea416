-- Rows absent from the newest marked snapshot marked SOLD at its marker time.
WITH present AS (SELECT DISTINCT list_no FROM feed_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL) AND list_no IS NOT NULL AND list_no <> ''),
t AS (SELECT l.*, l.listing_key IS NOT NULL AND l.listing_key NOT IN (SELECT list_no FROM present)
        AND l.listingstatus IS DISTINCT FROM 'SOLD' AS hit FROM listing_docs l)
SELECT id, listing_key, CASE WHEN hit THEN 'SOLD' ELSE listingstatus END AS listingstatus,
  CASE WHEN hit THEN strftime((SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)), '%Y-%m-%dT%H:%M:%S.%f') ELSE data['marked_sold_at'] END AS marked_sold_at,
  CASE WHEN hit THEN (SELECT max(marker_at) FROM feed_files WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_files WHERE marker_at IS NOT NULL)) ELSE updated_at END AS updated_at
FROM t
