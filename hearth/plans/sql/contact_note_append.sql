-- Stamped notes appended per contact in seq order; empty notes and unknown contacts rejected.
WITH a AS (SELECT contact_id, seq, '[' || strftime(requested_at, '%Y-%m-%d %H:%M:%S') || '] ' || changes['content'] AS entry
           FROM crm_requests WHERE target = 'contacts' AND op = 'append_note'
             AND contact_id IN (SELECT id FROM crm_contacts)
             AND changes['content'] IS NOT NULL AND regexp_replace(changes['content'], '^\s+|\s+$', '', 'g') <> ''),
g AS (SELECT contact_id, string_agg(entry, chr(10) || chr(10) ORDER BY seq) AS added FROM a GROUP BY 1)
SELECT c.id, CASE WHEN c.notes IS NOT NULL AND c.notes <> '' THEN c.notes || chr(10) || chr(10) || g.added ELSE g.added END AS notes,
  (SELECT max(requested_at) FROM crm_requests) AS updated_at
FROM crm_contacts c JOIN g ON g.contact_id = c.id
