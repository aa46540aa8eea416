-- Neighborhoods, timeline events and tasks appended from insert requests.
WITH r AS (SELECT * FROM crm_requests WHERE op = 'insert' AND target IN ('neighborhoods', 'timeline', 'tasks')),
base AS (SELECT 'neighborhoods' AS target, coalesce(max(id), 0) AS b FROM crm_neighborhoods
         UNION ALL SELECT 'timeline', coalesce(max(id), 0) FROM crm_timeline
         UNION ALL SELECT 'tasks', coalesce(max(id), 0) FROM crm_tasks)
SELECT r.seq, r.target, base.b + row_number() OVER (PARTITION BY r.target ORDER BY r.seq) AS new_id,
  CASE WHEN r.target <> 'neighborhoods' THEN r.contact_id END AS contact_id,
  CASE WHEN r.target = 'neighborhoods' THEN changes['name'] ELSE changes['title'] END AS label,
  CASE WHEN r.target = 'timeline' THEN coalesce(changes['description'], changes['body'])
       WHEN r.target = 'tasks' THEN changes['description'] END AS body,
  CASE WHEN r.target = 'tasks' THEN CAST(TRY_CAST(changes['due_date'] AS TIMESTAMP) AS TIMESTAMPTZ) END AS due_at,
  CASE WHEN r.target = 'tasks' THEN coalesce(changes['status'], 'pending') END AS status,
  CASE WHEN r.target = 'timeline' THEN coalesce(changes['event_type'], changes['type']) END AS event_type,
  (SELECT max(requested_at) FROM crm_requests) AS created_at
FROM r JOIN base ON base.target = r.target
