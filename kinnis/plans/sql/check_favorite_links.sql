-- Favorites naming an unknown user or listing.
SELECT 'favorite_user' AS link, favorite_id, user_id AS missing_id FROM favorites
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'favorite_property', favorite_id, property_id FROM favorites
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM properties WHERE property_id IS NOT NULL)
