-- Favorites with saver and listing in the collation's username order; first 10.
SELECT f.favorite_id, u.username, p.address, p.price
FROM favorites f
JOIN users u ON u.user_id = f.user_id
JOIN properties p ON p.property_id = f.property_id
ORDER BY translate(upper(rtrim(u.username)), 'ÄÖÕÜŠŽ', 'AOOUSZ'), f.favorite_id
LIMIT 10
