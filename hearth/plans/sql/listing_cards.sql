-- Every listing as a card; the busiest agent is featured and shown as 'Featured Agent'.
WITH featured AS (SELECT a FROM (SELECT coalesce(data['LIST_AGENT_ID'], raw['LIST_AGENT'], data['LIST_AGENT']) AS a FROM listing_docs) t WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a ASC LIMIT 1),
src AS (SELECT id, listing_key, CASE WHEN raw IS NOT NULL THEN raw ELSE data END AS m FROM listing_docs),
cards AS (
  SELECT id, listing_key AS LIST_NO,
    CASE WHEN coalesce(map_contains(m, 'LIST_PRICE'), false) THEN m['LIST_PRICE'] WHEN coalesce(map_contains(m, 'ListPrice'), false) THEN m['ListPrice'] ELSE '' END AS LIST_PRICE,
    CASE WHEN coalesce(map_contains(m, 'STREET_NUMBER'), false) THEN m['STREET_NUMBER'] ELSE '' END AS STREET_NO,
    CASE WHEN coalesce(map_contains(m, 'STREET_NAME'), false) THEN m['STREET_NAME'] WHEN coalesce(map_contains(m, 'StreetName'), false) THEN m['StreetName'] ELSE '' END AS STREET_NAME,
    CASE WHEN coalesce(map_contains(m, 'CITY'), false) THEN m['CITY'] WHEN coalesce(map_contains(m, 'City'), false) THEN m['City'] ELSE '' END AS CITY,
    CASE WHEN coalesce(map_contains(m, 'STATE'), false) THEN m['STATE'] WHEN coalesce(map_contains(m, 'StateOrProvince'), false) THEN m['StateOrProvince'] ELSE '' END AS STATE,
    CASE WHEN coalesce(map_contains(m, 'ZIP_CODE'), false) THEN m['ZIP_CODE'] WHEN coalesce(map_contains(m, 'PostalCode'), false) THEN m['PostalCode'] ELSE '' END AS ZIP_CODE,
    CASE WHEN coalesce(map_contains(m, 'NO_BEDROOMS'), false) THEN m['NO_BEDROOMS'] WHEN coalesce(map_contains(m, 'BedroomsTotal'), false) THEN m['BedroomsTotal'] ELSE '' END AS NO_BEDROOMS,
    CASE WHEN coalesce(map_contains(m, 'NO_FULL_BATHS'), false) THEN m['NO_FULL_BATHS'] WHEN coalesce(map_contains(m, 'BathroomsFull'), false) THEN m['BathroomsFull'] ELSE '' END AS NO_FULL_BATHS,
    CASE WHEN coalesce(map_contains(m, 'SQUARE_FEET'), false) THEN m['SQUARE_FEET'] WHEN coalesce(map_contains(m, 'LivingArea'), false) THEN m['LivingArea'] ELSE '' END AS SQUARE_FEET,
    CASE WHEN coalesce(map_contains(m, 'STATUS'), false) THEN m['STATUS'] WHEN coalesce(map_contains(m, 'ListingStatus'), false) THEN m['ListingStatus'] ELSE '' END AS STATUS,
    CASE WHEN coalesce(map_contains(m, 'REMARKS'), false) THEN m['REMARKS'] WHEN coalesce(map_contains(m, 'PublicRemarks'), false) THEN m['PublicRemarks'] ELSE '' END AS REMARKS,
    CASE WHEN coalesce(map_contains(m, 'LATITUDE'), false) THEN m['LATITUDE'] WHEN coalesce(map_contains(m, 'Latitude'), false) THEN m['Latitude'] ELSE '' END AS LATITUDE,
    CASE WHEN coalesce(map_contains(m, 'LONGITUDE'), false) THEN m['LONGITUDE'] WHEN coalesce(map_contains(m, 'Longitude'), false) THEN m['Longitude'] ELSE '' END AS LONGITUDE,
    CASE WHEN coalesce(map_contains(m, 'LIST_AGENT_NAME'), false) THEN m['LIST_AGENT_NAME'] ELSE '' END AS LIST_AGENT_NAME,
    CASE WHEN coalesce(map_contains(m, 'LIST_AGENT'), false) THEN m['LIST_AGENT'] ELSE '' END AS LIST_AGENT_ID
  FROM src)
SELECT id, LIST_NO, LIST_PRICE, STREET_NO, STREET_NAME, CITY, STATE, ZIP_CODE, NO_BEDROOMS, NO_FULL_BATHS,
  SQUARE_FEET, STATUS, REMARKS, LATITUDE, LONGITUDE,
  CASE WHEN coalesce(LIST_AGENT_ID = (SELECT a FROM featured), false) THEN 'Featured Agent' ELSE LIST_AGENT_NAME END AS LIST_AGENT_NAME,
  LIST_AGENT_ID, coalesce(LIST_AGENT_ID = (SELECT a FROM featured), false) AS IS_FEATURED
FROM cards
