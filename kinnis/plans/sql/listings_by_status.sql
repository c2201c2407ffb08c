-- Every active listing (status compared ignoring case and trailing spaces).
SELECT property_id, owner_id, city, price, status
FROM properties WHERE lower(rtrim(status)) = 'active'
