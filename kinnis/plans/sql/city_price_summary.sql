-- Per folded city: counts and price range and mean.
WITH f AS (SELECT translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, * FROM properties)
SELECT arg_min(city, property_id) AS city, count(*) AS listing_count,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'active') AS active_count,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM f GROUP BY city_key
