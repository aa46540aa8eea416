-- Street 'Ridge' and number '12'; else the five newest street-only hits.
WITH c AS (
  SELECT id, listing_key, updated_at, coalesce((CASE WHEN raw IS NOT NULL THEN raw['STREET_NAME'] ELSE data['StreetName'] END) ILIKE '%Ridge%', false) AS street_hit,
    coalesce((CASE WHEN raw IS NOT NULL THEN raw['STREET_NUMBER'] ELSE data['StreetNumber'] END) = '12', false) AS number_hit
  FROM listing_docs),
t1 AS (SELECT id, listing_key, 1 AS tier FROM c WHERE street_hit AND number_hit),
t2 AS (SELECT id, listing_key, 2 AS tier FROM c WHERE street_hit AND NOT EXISTS (SELECT 1 FROM t1)
       ORDER BY updated_at DESC NULLS FIRST, id ASC LIMIT 5)
SELECT * FROM t1 UNION ALL SELECT * FROM t2
