-- Cheapest active listings, cheapest first, ties by id; first 10.
SELECT property_id, address, city, price, property_type
FROM properties
WHERE lower(rtrim(status)) = 'active'
ORDER BY price, property_id
LIMIT 10
