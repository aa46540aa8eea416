-- Every contact's known neighborhoods, primary first, then by name.
SELECT l.contact_id,
  CAST(row_number() OVER (PARTITION BY l.contact_id ORDER BY coalesce(l.is_primary, false) DESC, n.name ASC NULLS LAST,
                                                           l.neighborhood_id ASC) AS INTEGER) AS position,
  l.neighborhood_id, n.name, coalesce(l.is_primary, false) AS is_primary
FROM crm_contact_neighborhoods l JOIN crm_neighborhoods n ON n.id = l.neighborhood_id
