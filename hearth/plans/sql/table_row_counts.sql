-- Row count of every listing, feed and CRM table.
SELECT 'listing_docs' AS table_name, count(*) AS rows FROM listing_docs
UNION ALL SELECT 'feed_rows' AS table_name, count(*) AS rows FROM feed_rows
UNION ALL SELECT 'feed_files' AS table_name, count(*) AS rows FROM feed_files
UNION ALL SELECT 'crm_contacts' AS table_name, count(*) AS rows FROM crm_contacts
UNION ALL SELECT 'crm_neighborhoods' AS table_name, count(*) AS rows FROM crm_neighborhoods
UNION ALL SELECT 'crm_contact_neighborhoods' AS table_name, count(*) AS rows FROM crm_contact_neighborhoods
UNION ALL SELECT 'crm_timeline' AS table_name, count(*) AS rows FROM crm_timeline
UNION ALL SELECT 'crm_tasks' AS table_name, count(*) AS rows FROM crm_tasks
UNION ALL SELECT 'crm_requests' AS table_name, count(*) AS rows FROM crm_requests
UNION ALL SELECT 'sync_runs' AS table_name, count(*) AS rows FROM sync_runs
