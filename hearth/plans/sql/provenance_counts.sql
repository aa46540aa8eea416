-- Sample (MA, TEST prefixes), real (digits only) and other listing rows.
WITH k AS (SELECT CASE WHEN coalesce(starts_with(listing_key, 'MA') OR starts_with(listing_key, 'TEST'), false) THEN 'sample'
                       WHEN coalesce(regexp_matches(listing_key, '^[0-9]+$'), false) THEN 'real' ELSE 'other' END AS kind
           FROM listing_docs)
SELECT 'sample' AS kind, count(*) FILTER (WHERE kind = 'sample') AS rows FROM k
UNION ALL SELECT 'real', count(*) FILTER (WHERE kind = 'real') FROM k
UNION ALL SELECT 'other', count(*) FILTER (WHERE kind = 'other') FROM k
