-- Listings per category of the status column, mapped and unmapped totals.
WITH c AS (SELECT count(*) FILTER (WHERE listingstatus IN ('ACT','CTG','NEW','PCG','BOM','EXT')) AS sale,
                  count(*) FILTER (WHERE listingstatus = 'RAC') AS rent,
                  count(*) FILTER (WHERE listingstatus = 'SOLD') AS sold, count(*) AS total FROM listing_docs)
SELECT 'For Sale' AS category, sale AS rows FROM c UNION ALL SELECT 'For Rent', rent FROM c
UNION ALL SELECT 'Sold', sold FROM c UNION ALL SELECT 'mapped', sale + rent + sold FROM c
UNION ALL SELECT 'unmapped', total - sale - rent - sold FROM c
