-- One-line duplicate census.
WITH k AS (SELECT listing_key, count(*) AS n FROM listing_docs GROUP BY 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) FILTER (WHERE listing_key IS NOT NULL) AS distinct_keys,
  count(*) FILTER (WHERE listing_key IS NOT NULL AND n > 1) AS duplicated_keys,
  CAST(coalesce(sum(n - 1) FILTER (WHERE listing_key IS NOT NULL AND n > 1), 0) AS BIGINT) AS surplus_rows,
  CAST(coalesce(sum(n) FILTER (WHERE listing_key IS NULL), 0) AS BIGINT) AS null_keys
FROM k
