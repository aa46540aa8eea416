-- Sold rows inside and beyond the first 1,000 positions of the main search order.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
o AS (SELECT listingstatus, row_number() OVER (ORDER BY coalesce(coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) = (SELECT a FROM featured), false) DESC, updated_at DESC NULLS FIRST, id ASC) AS pos FROM listing_docs)
SELECT 'In API Results' AS bucket, count(*) FILTER (WHERE listingstatus = 'SOLD' AND pos <= 25000) AS rows FROM o
UNION ALL SELECT 'Beyond API Limit', count(*) FILTER (WHERE listingstatus = 'SOLD' AND pos > 25000) FROM o
