-- Listings ranked by photo count, listings without photos count 0; first 10.
WITH c AS (SELECT property_id, count(*) AS n FROM property_images GROUP BY property_id)
SELECT p.property_id, p.address, p.city, p.price, coalesce(c.n, 0) AS image_count
FROM properties p LEFT JOIN c ON c.property_id = p.property_id
ORDER BY image_count DESC, p.property_id
LIMIT 10
