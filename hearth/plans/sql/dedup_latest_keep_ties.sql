-- Rows not strictly older than their key's newest row; NULL keys kept.
SELECT id, listing_key, updated_at FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY listing_key) AS m FROM listing_docs)
WHERE listing_key IS NULL OR m IS NULL OR updated_at = m
