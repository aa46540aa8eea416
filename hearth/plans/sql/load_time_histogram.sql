-- The ten busiest minutes of update time.
WITH b AS (SELECT date_trunc('minute', updated_at) AS bucket, count(*) AS rows FROM listing_docs
           WHERE updated_at IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, bucket ASC) AS INTEGER) AS rank, bucket, rows FROM b)
WHERE rank <= 10
