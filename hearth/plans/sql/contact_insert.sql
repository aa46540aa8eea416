-- Contacts created from insert requests, numbered after the largest id.
WITH r AS (SELECT seq, CASE WHEN coalesce(map_contains(changes, 'first_name'), false) THEN changes['first_name'] END AS first_name, CASE WHEN coalesce(map_contains(changes, 'last_name'), false) THEN changes['last_name'] END AS last_name,
             CASE WHEN coalesce(map_contains(changes, 'primary_personal_email'), false) THEN changes['primary_personal_email'] END AS primary_personal_email,
             CASE WHEN coalesce(map_contains(changes, 'mailing_city'), false) THEN changes['mailing_city'] WHEN coalesce(map_contains(changes, 'mailing_address_city'), false) THEN changes['mailing_address_city'] END AS mailing_city
           FROM crm_requests WHERE target = 'contacts' AND op = 'insert')
SELECT seq, (SELECT coalesce(max(id), 0) FROM crm_contacts) + row_number() OVER (ORDER BY seq) AS new_id,
  first_name, last_name, regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g') AS full_name,
  primary_personal_email, mailing_city, CAST(NULL AS INTEGER) AS health_score, (SELECT max(requested_at) FROM crm_requests) AS created_at, (SELECT max(requested_at) FROM crm_requests) AS updated_at
FROM r
