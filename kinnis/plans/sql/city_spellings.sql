-- Each distinct city spelling with its collation key and listing count.
SELECT city, translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, count(*) AS listing_count
FROM properties GROUP BY city
