-- Status pairs inside and beyond the first 1,000 rows of the main search order.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
o AS (SELECT listingstatus AS column_status, data['ListingStatus'] AS payload_status,
        row_number() OVER (ORDER BY coalesce(coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) = (SELECT a FROM featured), false) DESC, updated_at DESC NULLS FIRST, id ASC) AS pos FROM listing_docs)
SELECT CASE WHEN pos <= 25000 THEN 'head' ELSE 'rest' END AS part, column_status, payload_status, count(*) AS rows
FROM o GROUP BY 1, 2, 3
