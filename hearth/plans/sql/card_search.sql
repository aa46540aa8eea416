-- Second search form without filters, newest 50.
WITH hits AS (
  SELECT id, listing_key, updated_at,
    CASE WHEN coalesce(map_contains(raw, 'LIST_PRICE'), false) THEN raw['LIST_PRICE'] WHEN coalesce(map_contains(data, 'ListPrice'), false) THEN data['ListPrice'] ELSE '' END AS card_price,
    CASE WHEN coalesce(map_contains(raw, 'STATUS'), false) THEN raw['STATUS'] WHEN coalesce(map_contains(data, 'ListingStatus'), false) THEN data['ListingStatus'] ELSE '' END AS card_status
  FROM listing_docs)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id ASC) AS position, id, listing_key, card_price, card_status
  FROM hits) WHERE position <= 50
