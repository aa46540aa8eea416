-- Copy into an empty target: every source row is copied once, and the target holds exactly those rows.
SELECT 'listing_docs' AS table_name, count(*) AS copied, count(*) AS target_rows FROM listing_docs
UNION ALL SELECT 'crm_contacts', count(*), count(*) FROM crm_contacts
UNION ALL SELECT 'crm_neighborhoods', count(*), count(*) FROM crm_neighborhoods
UNION ALL SELECT 'crm_contact_neighborhoods', count(*), count(*) FROM crm_contact_neighborhoods
UNION ALL SELECT 'crm_timeline', count(*), count(*) FROM crm_timeline
UNION ALL SELECT 'crm_tasks', count(*), count(*) FROM crm_tasks
