-- Count and share per status value of the column.
WITH c AS (SELECT listingstatus AS status, count(*) AS rows FROM listing_docs GROUP BY listingstatus)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, status ASC NULLS FIRST) AS INTEGER) AS rank, status, rows,
  100.0 * rows / (SELECT count(*) FROM listing_docs) AS pct
FROM c
