-- Listings whose payload mentions the busiest agent's id.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1)
SELECT id, listing_key FROM listing_docs, featured f
WHERE (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%' || f.a || '%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%' || f.a || '%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%' || f.a || '%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%' || f.a || '%')) > 0, false))
