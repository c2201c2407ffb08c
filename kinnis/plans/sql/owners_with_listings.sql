-- Every user with each listing owned; users owning nothing get one null row.
SELECT u.user_id, u.username, p.property_id, p.status
FROM users u LEFT JOIN properties p ON p.owner_id = u.user_id
