-- The stream applies the same requests in seq order: its final counts per (target, op) equal the batch job's.
WITH r AS (SELECT * FROM crm_requests),
cdel AS (SELECT contact_id, min(seq) AS d FROM r WHERE target = 'contacts' AND op = 'delete'
         AND contact_id IN (SELECT id FROM crm_contacts) GROUP BY 1),
tdel AS (SELECT task_id, min(seq) AS d FROM r WHERE target = 'tasks' AND op = 'delete'
         AND task_id IN (SELECT id FROM crm_tasks) GROUP BY 1),
ndel AS (SELECT neighborhood_id, min(seq) AS d FROM r WHERE target = 'neighborhoods' AND op = 'delete'
         AND neighborhood_id IN (SELECT id FROM crm_neighborhoods) GROUP BY 1),
x AS (SELECT r.*,
        coalesce(r.contact_id IN (SELECT id FROM crm_contacts), false) AS c_in, cdel.d AS c_d,
        coalesce(r.task_id IN (SELECT id FROM crm_tasks), false) AS t_in, tdel.d AS t_d,
        coalesce(r.neighborhood_id IN (SELECT id FROM crm_neighborhoods), false) AS n_in, ndel.d AS n_d
      FROM r LEFT JOIN cdel ON cdel.contact_id = r.contact_id LEFT JOIN tdel ON tdel.task_id = r.task_id
      LEFT JOIN ndel ON ndel.neighborhood_id = r.neighborhood_id),
y AS (SELECT *, c_in AND (c_d IS NULL OR seq < c_d) AS c_ok, t_in AND (t_d IS NULL OR seq < t_d) AS t_ok,
        n_in AND (n_d IS NULL OR seq < n_d) AS n_ok FROM x),
judged AS (SELECT seq, target, op, contact_id, neighborhood_id, CASE
    WHEN target = 'contacts' AND op = 'insert' THEN true
    WHEN target = 'contacts' AND op = 'delete' THEN c_in AND seq = c_d
    WHEN target = 'contacts' AND op = 'patch' THEN c_ok AND len(list_filter(map_keys(changes), lambda k: list_contains(['first_name', 'last_name', 'full_name', 'primary_personal_email', 'primary_personal_phone', 'mailing_address_line_1', 'mailing_address_line_2', 'mailing_city', 'mailing_state', 'mailing_zip_code', 'health_score', 'custom_tags', 'owner_user_id', 'assignee_user_id', 'notes', 'lead_source', 'birthday', 'company_name', 'stage', 'last_contacted_at', 'mailing_address_line1', 'mailing_address_line2', 'mailing_address_city', 'mailing_address_state', 'mailing_address_zip'], k))) > 0
    WHEN target = 'contacts' AND op = 'append_note' THEN c_ok AND changes['content'] IS NOT NULL
         AND regexp_replace(changes['content'], '^\s+|\s+$', '', 'g') <> ''
    WHEN target = 'tasks' AND op = 'insert' THEN c_ok
    WHEN target = 'tasks' AND op = 'patch' THEN t_ok AND len(list_filter(map_keys(changes), lambda k: list_contains(['title', 'description', 'due_date', 'priority', 'status'], k))) > 0
    WHEN target = 'tasks' AND op = 'delete' THEN t_in AND seq = t_d
    WHEN target = 'timeline' AND op = 'insert' THEN c_ok
    WHEN target = 'neighborhoods' AND op = 'insert' THEN true
    WHEN target = 'neighborhoods' AND op = 'patch' THEN n_ok AND len(list_filter(map_keys(changes), lambda k: list_contains(['name', 'geojson', 'share_link'], k))) > 0
    WHEN target = 'neighborhoods' AND op = 'delete' THEN n_in AND seq = n_d
    WHEN target = 'contact_neighborhoods' AND op = 'assign' THEN c_ok AND n_ok
    WHEN target = 'contact_neighborhoods' AND op = 'delete' THEN NULL
    ELSE false END AS ok
  FROM y),
links AS (SELECT j.seq, j.target, j.op,
    coalesce((SELECT e.op = 'assign' FROM judged e
              WHERE e.target = 'contact_neighborhoods' AND e.contact_id = j.contact_id
                AND e.neighborhood_id = j.neighborhood_id AND e.seq < j.seq
                AND (e.op = 'delete' OR (e.op = 'assign' AND e.ok))
              ORDER BY e.seq DESC LIMIT 1),
             EXISTS (SELECT 1 FROM crm_contact_neighborhoods l
                     WHERE l.contact_id = j.contact_id AND l.neighborhood_id = j.neighborhood_id)) AS ok
  FROM judged j WHERE j.target = 'contact_neighborhoods' AND j.op = 'delete'),
final AS (SELECT seq, target, op, ok FROM judged WHERE NOT (target = 'contact_neighborhoods' AND op = 'delete')
          UNION ALL SELECT seq, target, op, ok FROM links)
SELECT target, op, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected
FROM final GROUP BY 1, 2
