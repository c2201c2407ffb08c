-- Primary key values that are null or held by more than one row.
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS row_count FROM users GROUP BY 2 HAVING user_id IS NULL OR count(*) > 1
UNION ALL SELECT 'properties', property_id, count(*) FROM properties GROUP BY 2 HAVING property_id IS NULL OR count(*) > 1
UNION ALL SELECT 'property_images', img_id, count(*) FROM property_images GROUP BY 2 HAVING img_id IS NULL OR count(*) > 1
UNION ALL SELECT 'favorites', favorite_id, count(*) FROM favorites GROUP BY 2 HAVING favorite_id IS NULL OR count(*) > 1
UNION ALL SELECT 'inquiries', inquiry_id, count(*) FROM inquiries GROUP BY 2 HAVING inquiry_id IS NULL OR count(*) > 1
