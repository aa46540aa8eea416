-- Sold listings per status text, exact and fuzzy.
WITH r AS (
  SELECT coalesce(listingstatus, data['ListingStatus']) AS status,
    coalesce(listingstatus IN ('SOLD','SLD'), false) OR coalesce(data['ListingStatus'] IN ('SOLD','SLD'), false) AS exact,
    coalesce(lower(listingstatus) LIKE '%sold%' OR lower(listingstatus) LIKE '%sld%', false) OR coalesce(lower(data['ListingStatus']) LIKE '%sold%' OR lower(data['ListingStatus']) LIKE '%sld%', false) AS fuzzy
  FROM listing_docs)
SELECT 'exact' AS mode, status, count(*) AS rows FROM r WHERE exact GROUP BY status
UNION ALL SELECT 'fuzzy', status, count(*) FROM r WHERE fuzzy GROUP BY status
