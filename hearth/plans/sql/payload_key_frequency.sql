-- The 15 most common top-level payload keys, a raw line counting as _raw_data.
WITH k AS (
  SELECT unnest(map_keys(data)) AS payload_key FROM listing_docs WHERE NOT coalesce(starts_with(listing_key, 'TEST'), false) AND data IS NOT NULL
  UNION ALL SELECT '_raw_data' FROM listing_docs WHERE NOT coalesce(starts_with(listing_key, 'TEST'), false) AND raw IS NOT NULL),
c AS (SELECT payload_key, count(*) AS rows FROM k GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, payload_key ASC) AS INTEGER) AS rank, payload_key, rows FROM c)
WHERE rank <= 15
