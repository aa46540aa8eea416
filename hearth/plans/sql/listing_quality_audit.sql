-- One-row data-quality scorecard of the listing table.
WITH k AS (SELECT listing_key, count(*) AS n FROM listing_docs WHERE listing_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE listing_key IS NULL) AS null_keys,
  (SELECT count(*) FROM k) AS duplicated_keys, (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM k) AS surplus_rows,
  count(*) FILTER (WHERE listingstatus IS DISTINCT FROM data['ListingStatus']) AS status_mismatch,
  count(*) FILTER (WHERE NOT coalesce(listingstatus IN ('ACT','CTG','NEW','PCG','BOM','EXT','RAC','SOLD'), false)) AS unmapped_status,
  count(*) FILTER (WHERE listprice IS DISTINCT FROM data['ListPrice']) AS stale_price,
  count(*) FILTER (WHERE raw IS NULL) AS no_raw,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false)) AS bad_price
FROM listing_docs
