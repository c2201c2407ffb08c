-- Cities, spellings folded together, with more than 1000 listings; largest first.
WITH f AS (
  SELECT translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, city, property_id
  FROM properties)
SELECT arg_min(city, property_id) AS city, count(*) AS listing_count
FROM f GROUP BY city_key
HAVING count(*) > 1000
ORDER BY listing_count DESC, city_key
LIMIT 10
