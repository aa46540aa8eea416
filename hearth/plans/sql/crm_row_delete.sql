-- Rows removed by each delete request, in seq order.
WITH d AS (SELECT * FROM crm_requests WHERE op = 'delete'),
x AS (SELECT seq, target,
        CASE target WHEN 'contacts' THEN contact_id IN (SELECT id FROM crm_contacts)
                    WHEN 'tasks' THEN task_id IN (SELECT id FROM crm_tasks)
                    WHEN 'neighborhoods' THEN neighborhood_id IN (SELECT id FROM crm_neighborhoods)
                    WHEN 'contact_neighborhoods' THEN EXISTS (SELECT 1 FROM crm_contact_neighborhoods l
                        WHERE l.contact_id = d.contact_id AND l.neighborhood_id = d.neighborhood_id) END AS existed,
        row_number() OVER (PARTITION BY target,
          CASE WHEN target IN ('contacts', 'contact_neighborhoods') THEN contact_id END,
          CASE WHEN target = 'tasks' THEN task_id END,
          CASE WHEN target IN ('neighborhoods', 'contact_neighborhoods') THEN neighborhood_id END ORDER BY seq) AS nth
      FROM d)
SELECT seq, target, CAST(CASE WHEN coalesce(existed, false) AND nth = 1 THEN 1 ELSE 0 END AS BIGINT) AS removed FROM x
