-- Listings for every key of the newest snapshot, with the keys not found.
WITH req AS (
  SELECT DISTINCT list_no AS requested_key FROM feed_rows
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_rows) AND list_no IS NOT NULL AND list_no <> '')
SELECT r.requested_key, l.id, l.updated_at, l.id IS NOT NULL AS found
FROM req r LEFT JOIN listing_docs l ON l.listing_key = r.requested_key
