-- Every row of the ten most duplicated keys, newest first within a key.
WITH k AS (SELECT listing_key, count(*) AS rows FROM listing_docs WHERE listing_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
top AS (SELECT listing_key, row_number() OVER (ORDER BY rows DESC, listing_key ASC) AS key_rank FROM k)
SELECT CAST(t.key_rank AS INTEGER) AS key_rank,
  CAST(row_number() OVER (PARTITION BY l.listing_key ORDER BY l.updated_at DESC NULLS FIRST, l.id DESC) AS INTEGER) AS position,
  l.id, l.listing_key, l.updated_at
FROM listing_docs l JOIN top t ON l.listing_key = t.listing_key WHERE t.key_rank <= 10
