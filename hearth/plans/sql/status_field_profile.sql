-- Non-NULL value counts of every column and payload key named like 'status'.
WITH f AS (
  SELECT 'column.listingstatus' AS field, listingstatus AS value FROM listing_docs
  UNION ALL SELECT 'data.' || e.key, e.value FROM (SELECT unnest(map_entries(data)) AS e FROM listing_docs)
    WHERE lower(e.key) LIKE '%status%'
  UNION ALL SELECT 'raw.' || e.key, e.value FROM (SELECT unnest(map_entries(raw)) AS e FROM listing_docs)
    WHERE lower(e.key) LIKE '%status%')
SELECT field, value, count(*) AS rows FROM f WHERE value IS NOT NULL GROUP BY 1, 2
