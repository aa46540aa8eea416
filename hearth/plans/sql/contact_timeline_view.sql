-- Each contact's events, newest first.
SELECT contact_id, CAST(row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
  id, event_type, title, created_at FROM crm_timeline
