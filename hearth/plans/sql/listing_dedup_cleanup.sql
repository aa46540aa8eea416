-- Clean-up survivors: newest row per non-NULL key, every NULL-key row.
SELECT id, listing_key, updated_at FROM listing_docs WHERE listing_key IS NULL
UNION ALL
SELECT id, listing_key, updated_at FROM listing_docs WHERE listing_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
