-- The busiest agent's listings per property type, with sorted keys.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
hits AS (SELECT coalesce(raw['PROPERTY_TYPE'], data['PROPERTY_TYPE'], 'Unknown') AS property_type, listing_key
         FROM listing_docs, featured fe WHERE (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%' || fe.a || '%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%' || fe.a || '%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%' || fe.a || '%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%' || fe.a || '%')) > 0, false)))
SELECT property_type, count(*) AS rows, list_sort(list(listing_key) FILTER (WHERE listing_key IS NOT NULL)) AS keys
FROM hits GROUP BY 1
