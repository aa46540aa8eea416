-- Contacts linked to each neighborhood, in total and as primary.
SELECT n.id, n.name, count(DISTINCT l.contact_id) AS contacts,
  count(DISTINCT l.contact_id) FILTER (WHERE l.is_primary) AS primary_contacts
FROM crm_neighborhoods n LEFT JOIN crm_contact_neighborhoods l ON l.neighborhood_id = n.id GROUP BY n.id, n.name
