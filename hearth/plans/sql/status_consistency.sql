-- The ten most frequent (column, payload) status pairs.
WITH p AS (SELECT listingstatus AS column_status, data['ListingStatus'] AS payload_status, count(*) AS rows
           FROM listing_docs GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, column_status ASC NULLS FIRST, payload_status ASC NULLS FIRST) AS INTEGER) AS rank,
    column_status, payload_status, rows FROM p) WHERE rank <= 10
