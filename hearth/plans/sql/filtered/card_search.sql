-- Second search form: 200k-600k, exactly 3 bedrooms, raw or payload value, newest 50.
WITH hits AS (
  SELECT id, listing_key, updated_at,
    CASE WHEN coalesce(map_contains(raw, 'LIST_PRICE'), false) THEN raw['LIST_PRICE'] WHEN coalesce(map_contains(data, 'ListPrice'), false) THEN data['ListPrice'] ELSE '' END AS card_price,
    CASE WHEN coalesce(map_contains(raw, 'STATUS'), false) THEN raw['STATUS'] WHEN coalesce(map_contains(data, 'ListingStatus'), false) THEN data['ListingStatus'] ELSE '' END AS card_status
  FROM listing_docs
  WHERE (coalesce((CASE WHEN regexp_matches(regexp_replace(raw['LIST_PRICE'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(raw['LIST_PRICE'], '^\s+|\s+$', '', 'g') AS BIGINT) END) >= 200000, false) OR coalesce((CASE WHEN regexp_matches(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g') AS BIGINT) END) >= 200000, false))
    AND (coalesce((CASE WHEN regexp_matches(regexp_replace(raw['LIST_PRICE'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(raw['LIST_PRICE'], '^\s+|\s+$', '', 'g') AS BIGINT) END) <= 600000, false) OR coalesce((CASE WHEN regexp_matches(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g') AS BIGINT) END) <= 600000, false))
    AND (coalesce((CASE WHEN regexp_matches(regexp_replace(raw['NO_BEDROOMS'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(raw['NO_BEDROOMS'], '^\s+|\s+$', '', 'g') AS BIGINT) END) = 3, false) OR coalesce((CASE WHEN regexp_matches(regexp_replace(data['BedroomsTotal'], '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(data['BedroomsTotal'], '^\s+|\s+$', '', 'g') AS BIGINT) END) = 3, false)))
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id ASC) AS position, id, listing_key, card_price, card_status
  FROM hits) WHERE position <= 50
