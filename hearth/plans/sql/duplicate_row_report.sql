-- The five most repeated rows over the key and the fourteen promoted columns.
WITH g AS (SELECT listing_key, listingid, listingkey, listprice, streetname, city, stateorprovince, postalcode, bedroomstotal, bathroomstotalinteger, livingarea, latitude, longitude, listingstatus, modificationtimestamp, count(*) AS rows FROM listing_docs GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, listing_key ASC NULLS FIRST, listingid ASC NULLS FIRST, listingkey ASC NULLS FIRST, listprice ASC NULLS FIRST, streetname ASC NULLS FIRST, city ASC NULLS FIRST, stateorprovince ASC NULLS FIRST, postalcode ASC NULLS FIRST, bedroomstotal ASC NULLS FIRST, bathroomstotalinteger ASC NULLS FIRST, livingarea ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, listingstatus ASC NULLS FIRST, modificationtimestamp ASC NULLS FIRST) AS INTEGER) AS rank,
  listing_key, listingstatus, listprice, rows FROM g) WHERE rank <= 5
