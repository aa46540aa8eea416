-- The ten most repeated (street, town, price text) groups.
WITH g AS (SELECT streetname, city, listprice, count(*) AS rows FROM listing_docs
           WHERE streetname IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, streetname ASC, city ASC, listprice ASC NULLS FIRST) AS INTEGER) AS rank,
  streetname, city, listprice, rows FROM g) WHERE rank <= 10
