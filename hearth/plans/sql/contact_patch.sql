-- Contacts after patches in seq order: last value per field, full name rebuilt from name parts.
WITH acc AS (SELECT seq, contact_id, changes FROM crm_requests WHERE target = 'contacts' AND op = 'patch'
             AND contact_id IN (SELECT id FROM crm_contacts) AND list_has_any(map_keys(changes), ['first_name', 'last_name', 'full_name', 'primary_personal_email', 'primary_personal_phone', 'mailing_address_line_1', 'mailing_address_line_2', 'mailing_city', 'mailing_state', 'mailing_zip_code', 'health_score', 'custom_tags', 'owner_user_id', 'assignee_user_id', 'notes', 'lead_source', 'birthday', 'company_name', 'stage', 'last_contacted_at', 'mailing_address_line1', 'mailing_address_line2', 'mailing_address_city', 'mailing_address_state', 'mailing_address_zip'])),
raw_ev AS (SELECT contact_id, seq, e.key AS input_key, CASE e.key WHEN 'mailing_address_line1' THEN 'mailing_address_line_1' WHEN 'mailing_address_line2' THEN 'mailing_address_line_2' WHEN 'mailing_address_city' THEN 'mailing_city' WHEN 'mailing_address_state' THEN 'mailing_state' WHEN 'mailing_address_zip' THEN 'mailing_zip_code' ELSE e.key END AS field, e.value AS value
           FROM (SELECT contact_id, seq, unnest(map_entries(changes)) AS e FROM acc)),
ev AS (SELECT contact_id, seq, field, value FROM raw_ev WHERE list_contains(['first_name', 'last_name', 'full_name', 'primary_personal_email', 'primary_personal_phone', 'mailing_address_line_1', 'mailing_address_line_2', 'mailing_city', 'mailing_state', 'mailing_zip_code', 'health_score', 'custom_tags', 'owner_user_id', 'assignee_user_id', 'notes', 'lead_source', 'birthday', 'company_name', 'stage', 'last_contacted_at'], field)
       QUALIFY row_number() OVER (PARTITION BY contact_id, seq, field ORDER BY (input_key = field) DESC) = 1),
lastv AS (SELECT contact_id, field, arg_max_null(value, seq) AS v, max(seq) AS s FROM ev GROUP BY 1, 2),
r AS (SELECT contact_id, max(seq) AS r FROM ev WHERE field IN ('first_name', 'last_name') AND value IS NOT NULL GROUP BY 1),
parts AS (SELECT r.contact_id, r.r,
   arg_max_null(ev.value, ev.seq) FILTER (WHERE ev.field = 'first_name' AND ev.seq = r.r) AS g_first,
   arg_max_null(ev.value, ev.seq) FILTER (WHERE ev.field = 'last_name' AND ev.seq = r.r) AS g_last,
   arg_max_null(ev.value, ev.seq) FILTER (WHERE ev.field = 'first_name' AND ev.seq < r.r) AS b_first,
   bool_or(ev.field = 'first_name' AND ev.seq < r.r) AS hb_first,
   arg_max_null(ev.value, ev.seq) FILTER (WHERE ev.field = 'last_name' AND ev.seq < r.r) AS b_last,
   bool_or(ev.field = 'last_name' AND ev.seq < r.r) AS hb_last
  FROM r JOIN ev ON ev.contact_id = r.contact_id GROUP BY 1, 2),
c AS (SELECT c.id, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'first_name') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'first_name') ELSE c.first_name END AS first_name, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'last_name') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'last_name') ELSE c.last_name END AS last_name, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'primary_personal_email') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'primary_personal_email') ELSE c.primary_personal_email END AS primary_personal_email, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'primary_personal_phone') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'primary_personal_phone') ELSE c.primary_personal_phone END AS primary_personal_phone, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'mailing_city') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'mailing_city') ELSE c.mailing_city END AS mailing_city, CASE WHEN EXISTS (SELECT 1 FROM lastv x WHERE x.contact_id = c.id AND x.field = 'stage') THEN (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'stage') ELSE c.stage END AS stage,
        (SELECT v FROM lastv x WHERE x.contact_id = c.id AND x.field = 'full_name') AS v_full,
        (SELECT s FROM lastv x WHERE x.contact_id = c.id AND x.field = 'full_name') AS s_full,
        c.full_name AS old_full, c.first_name AS old_first, c.last_name AS old_last
      FROM crm_contacts c WHERE c.id IN (SELECT contact_id FROM acc))
SELECT c.id, c.first_name, c.last_name,
  CASE WHEN c.s_full IS NOT NULL AND (p.r IS NULL OR c.s_full > p.r) THEN c.v_full
       WHEN p.r IS NOT NULL THEN regexp_replace(coalesce(coalesce(p.g_first, CASE WHEN p.hb_first THEN p.b_first ELSE c.old_first END), '') || ' ' || coalesce(coalesce(p.g_last, CASE WHEN p.hb_last THEN p.b_last ELSE c.old_last END), ''), '^\s+|\s+$', '', 'g')
       ELSE c.old_full END AS full_name,
  c.primary_personal_email, c.primary_personal_phone, c.mailing_city, c.stage, (SELECT max(requested_at) FROM crm_requests) AS updated_at
FROM c LEFT JOIN parts p ON p.contact_id = c.id
