-- Two newest rows mentioning the busiest agent, then the newest one that does not.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
f AS (SELECT id, listing_key, updated_at, (coalesce(len(list_filter(map_keys(data), lambda k: k LIKE '%' || fe.a || '%')) > 0 OR len(list_filter(map_values(data), lambda v: v LIKE '%' || fe.a || '%')) > 0, false) OR coalesce(len(list_filter(map_keys(raw), lambda k: k LIKE '%' || fe.a || '%')) > 0 OR len(list_filter(map_values(raw), lambda v: v LIKE '%' || fe.a || '%')) > 0, false)) AS mentions
      FROM listing_docs, featured fe),
mine AS (SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id ASC) AS slot, id, listing_key FROM f WHERE mentions),
rest AS (SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id ASC) + 2 AS slot, id, listing_key FROM f WHERE NOT mentions)
SELECT CAST(slot AS INTEGER) AS slot, id, listing_key FROM mine WHERE slot <= 2
UNION ALL SELECT CAST(slot AS INTEGER), id, listing_key FROM rest WHERE slot <= 3
