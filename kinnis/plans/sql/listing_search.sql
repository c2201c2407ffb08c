-- Active listings in Tallinn (collation-folded) priced 100,000 to 400,000 with 2+ bedrooms.
SELECT property_id, address, city, price, bedrooms, bathrooms, sqft, property_type
FROM properties
WHERE translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') = 'TALLINN'
  AND price >= 100000 AND price <= 400000 AND bedrooms >= 2
  AND lower(rtrim(status)) = 'active'
ORDER BY price, property_id
