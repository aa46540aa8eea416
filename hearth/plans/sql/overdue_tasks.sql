-- Open tasks due before the newest request time, with whole days late.
SELECT id, contact_id, due_at, CAST(floor((epoch((SELECT max(requested_at) FROM crm_requests)) - epoch(due_at)) / 86400) AS BIGINT) AS days_overdue
FROM crm_tasks WHERE due_at IS NOT NULL AND due_at < (SELECT max(requested_at) FROM crm_requests) AND NOT coalesce(lower(status) IN ('completed', 'cancelled'), false)
