-- Promoted columns refilled from the payload; auto-marked rows stay SOLD.
SELECT id, data['ListingID'] AS listingid, data['ListingKey'] AS listingkey, data['ListPrice'] AS listprice, data['StreetName'] AS streetname, data['City'] AS city, data['StateOrProvince'] AS stateorprovince, data['PostalCode'] AS postalcode, data['BedroomsTotal'] AS bedroomstotal, data['BathroomsTotalInteger'] AS bathroomstotalinteger, data['LivingArea'] AS livingarea, data['Latitude'] AS latitude, data['Longitude'] AS longitude, CASE WHEN data['auto_marked_sold'] = 'true' THEN 'SOLD' ELSE data['ListingStatus'] END AS listingstatus, data['ModificationTimestamp'] AS modificationtimestamp FROM listing_docs
