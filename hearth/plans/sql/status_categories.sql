-- Category of every listing from the status column.
SELECT id, listingstatus AS status, CASE WHEN listingstatus IN ('ACT','CTG','NEW','PCG','BOM','EXT') THEN 'For Sale' WHEN listingstatus = 'RAC' THEN 'For Rent' WHEN listingstatus = 'SOLD' THEN 'Sold' ELSE 'Unknown' END AS category FROM listing_docs
