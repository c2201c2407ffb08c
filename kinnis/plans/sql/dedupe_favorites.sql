-- The lowest-id stored row of every user-listing pair.
SELECT DISTINCT ON (user_id, property_id) favorite_id, user_id, property_id, created_at
FROM favorites ORDER BY user_id, property_id, favorite_id, created_at
