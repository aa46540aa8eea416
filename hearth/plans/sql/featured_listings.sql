-- Home page: the busiest agent's raw-feed listings first, then newest, six rows.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
f AS (SELECT id, listing_key, updated_at, coalesce(raw['LIST_AGENT'] = (SELECT a FROM featured), false) AS is_agent FROM listing_docs)
SELECT CAST(rank AS INTEGER) AS rank, id, listing_key, is_agent FROM (
  SELECT row_number() OVER (ORDER BY is_agent DESC, updated_at DESC NULLS FIRST, id ASC) AS rank, * FROM f)
WHERE rank <= 6
