-- Listings priced 100,000-300,000 (column price, else payload price).
SELECT id, listing_key, price FROM (
  SELECT id, listing_key, coalesce((CASE WHEN regexp_matches(regexp_replace(listprice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(listprice, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END), (CASE WHEN regexp_matches(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END)) AS price FROM listing_docs)
WHERE price BETWEEN 100000 AND 300000
