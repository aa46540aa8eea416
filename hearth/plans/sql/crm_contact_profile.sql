-- One profile row per contact, as of the newest request time.
WITH ls AS (SELECT l.contact_id, count(*) AS neighborhoods, min(n.name) FILTER (WHERE l.is_primary) AS primary_neighborhood
            FROM crm_contact_neighborhoods l LEFT JOIN crm_neighborhoods n ON n.id = l.neighborhood_id GROUP BY 1),
ts AS (SELECT contact_id, count(*) FILTER (WHERE NOT coalesce(lower(status) IN ('completed', 'cancelled'), false)) AS open_tasks,
         count(*) FILTER (WHERE NOT coalesce(lower(status) IN ('completed', 'cancelled'), false) AND due_at IS NOT NULL AND due_at < (SELECT max(requested_at) FROM crm_requests)) AS overdue_tasks FROM crm_tasks GROUP BY 1),
es AS (SELECT contact_id, count(*) AS events, max(created_at) AS last_event_at FROM crm_timeline GROUP BY 1)
SELECT c.id, coalesce(ls.neighborhoods, 0) AS neighborhoods, ls.primary_neighborhood, coalesce(ts.open_tasks, 0) AS open_tasks,
  coalesce(ts.overdue_tasks, 0) AS overdue_tasks, coalesce(es.events, 0) AS events, es.last_event_at
FROM crm_contacts c LEFT JOIN ls ON ls.contact_id = c.id LEFT JOIN ts ON ts.contact_id = c.id LEFT JOIN es ON es.contact_id = c.id
