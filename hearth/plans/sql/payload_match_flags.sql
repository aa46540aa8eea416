-- Probe matches (agent, SOLD, auto_marked_sold) of every row matching any probe.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
flags AS (
  SELECT id, (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%' || f.a || '%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%' || f.a || '%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%' || f.a || '%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%' || f.a || '%')) > 0, false)) AS p_agent, (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%SOLD%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%SOLD%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%SOLD%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%SOLD%')) > 0, false)) AS p_sold,
    (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%auto_marked_sold%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%auto_marked_sold%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%auto_marked_sold%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%auto_marked_sold%')) > 0, false)) AS p_auto
  FROM listing_docs, featured f)
SELECT id, 'agent' AS probe, p_agent AS matched FROM flags WHERE p_agent OR p_sold OR p_auto
UNION ALL SELECT id, 'sold', p_sold FROM flags WHERE p_agent OR p_sold OR p_auto
UNION ALL SELECT id, 'auto_marked', p_auto FROM flags WHERE p_agent OR p_sold OR p_auto
