-- The 20 newest listings.
SELECT CAST(rank AS INTEGER) AS rank, id, listing_key, updated_at FROM (
  SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rank, id, listing_key, updated_at
  FROM listing_docs) WHERE rank <= 20
