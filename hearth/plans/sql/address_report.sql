-- Printable address lines of listings with a raw feed line.
SELECT id, listing_key, regexp_replace((CASE WHEN coalesce(map_contains(raw, 'STREET_NUMBER'), false) THEN coalesce(raw['STREET_NUMBER'], 'None') ELSE '' END || ' ' || CASE WHEN coalesce(map_contains(raw, 'STREET_NAME'), false) THEN coalesce(raw['STREET_NAME'], 'None') ELSE 'Unknown Street' END || ', ' || CASE WHEN coalesce(map_contains(raw, 'CITY'), false) THEN coalesce(raw['CITY'], 'None') ELSE CASE WHEN coalesce(map_contains(data, 'City'), false) THEN coalesce(data['City'], 'None') ELSE 'Unknown City' END END || ', ' || CASE WHEN coalesce(map_contains(raw, 'STATE'), false) THEN coalesce(raw['STATE'], 'None') ELSE 'Unknown State' END || ' ' || CASE WHEN coalesce(map_contains(raw, 'ZIP_CODE'), false) THEN coalesce(raw['ZIP_CODE'], 'None') ELSE 'Unknown Zip' END), '^\s+|\s+$', '', 'g') AS address,
  CASE WHEN coalesce(map_contains(raw, 'LIST_AGENT'), false) THEN coalesce(raw['LIST_AGENT'], 'None') ELSE 'Unknown Agent' END AS agent,
  CASE WHEN coalesce(map_contains(raw, 'LIST_PRICE'), false) THEN coalesce(raw['LIST_PRICE'], 'None') ELSE CASE WHEN coalesce(map_contains(data, 'ListPrice'), false) THEN coalesce(data['ListPrice'], 'None') ELSE 'Unknown Price' END END AS price,
  CASE WHEN coalesce(map_contains(raw, 'STATUS'), false) THEN coalesce(raw['STATUS'], 'None') ELSE 'Unknown Status' END AS status
FROM listing_docs WHERE raw IS NOT NULL
