-- Listings saved by the most distinct users; first 10.
WITH f AS (SELECT property_id, count(DISTINCT user_id) AS n FROM favorites GROUP BY property_id)
SELECT p.property_id, p.address, p.city, p.price, coalesce(f.n, 0) AS favorite_users
FROM properties p LEFT JOIN f ON f.property_id = p.property_id
ORDER BY favorite_users DESC, p.property_id
LIMIT 10
