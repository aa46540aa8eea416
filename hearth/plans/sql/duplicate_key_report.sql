-- Listing keys on more than one row (NULL a group), ranked.
WITH g AS (SELECT listing_key AS key_value, count(*) AS rows, min(updated_at) AS first_seen, max(updated_at) AS last_seen
           FROM listing_docs GROUP BY 1 HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key_value ASC NULLS FIRST) AS INTEGER) AS rank, key_value, rows,
  first_seen, last_seen FROM g
