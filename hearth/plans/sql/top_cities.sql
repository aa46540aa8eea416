-- The ten busiest (payload City, StateOrProvince) pairs, TEST keys excluded.
WITH c AS (SELECT data['City'] AS city, data['StateOrProvince'] AS state, count(*) AS rows FROM listing_docs
           WHERE NOT coalesce(starts_with(listing_key, 'TEST'), false) GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, city ASC NULLS FIRST, state ASC NULLS FIRST) AS INTEGER) AS rank,
  city, state, rows FROM c) WHERE rank <= 10
