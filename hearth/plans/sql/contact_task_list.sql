-- Each contact's tasks by due date (undated last), then newest created.
SELECT contact_id, CAST(row_number() OVER (PARTITION BY contact_id ORDER BY due_at ASC NULLS LAST, created_at DESC NULLS FIRST, id ASC) AS INTEGER) AS position,
  id, title, due_at, status FROM crm_tasks
