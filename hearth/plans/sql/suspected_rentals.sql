-- ACT listings priced under 10,000: the 15 cheapest and the total.
WITH m AS (
  SELECT id, listing_key, (CASE WHEN regexp_matches(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(data['ListPrice'], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) AS price FROM listing_docs WHERE listingstatus = 'ACT'),
hits AS (SELECT * FROM m WHERE price < 10000)
SELECT CAST(rank AS INTEGER) AS rank, id, listing_key, price, total FROM (
  SELECT row_number() OVER (ORDER BY price ASC, id ASC) AS rank, id, listing_key, price,
    (SELECT count(*) FROM hits) AS total FROM hits) WHERE rank <= 15
