-- Each contact's non-empty notes as a note record.
SELECT 'contact_' || id || '_notes' AS note_id, id AS contact_id, notes AS content, 'Contact Notes' AS title,
  'general' AS note_type, 'System' AS author, created_at FROM crm_contacts WHERE notes IS NOT NULL AND notes <> ''
