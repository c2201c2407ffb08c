-- Listings per known owner and stored status value.
SELECT owner_id, status, count(*) AS listing_count
FROM properties p WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.owner_id)
GROUP BY owner_id, status
