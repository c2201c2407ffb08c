-- Per folded city: listings, total price over total floor area, lowest and highest ratio.
WITH f AS (SELECT translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, city, property_id,
                  CASE WHEN sqft > 0 THEN price END AS sized_price,
                  CASE WHEN sqft > 0 THEN sqft END AS sized_area,
                  CASE WHEN sqft > 0 THEN CAST(price AS DOUBLE) / sqft END AS ppsf
           FROM properties)
SELECT arg_min(city, property_id) AS city, count(*) AS listing_count,
       CAST(sum(sized_price) AS DOUBLE) / CAST(sum(sized_area) AS DOUBLE) AS price_per_sqft,
       min(ppsf) AS min_price_per_sqft, max(ppsf) AS max_price_per_sqft
FROM f GROUP BY city_key
