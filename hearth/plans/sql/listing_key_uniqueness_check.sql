-- Non-NULL listing keys held by more than one row.
SELECT listing_key, count(*) AS rows FROM listing_docs WHERE listing_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
