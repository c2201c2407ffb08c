-- Smallest and largest id and row count of each stored table.
SELECT 'users' AS table_name, 'user_id' AS key_column, min(user_id) AS min_id, max(user_id) AS max_id, count(*) AS row_count FROM users
UNION ALL SELECT 'properties', 'property_id', min(property_id), max(property_id), count(*) FROM properties
UNION ALL SELECT 'property_images', 'img_id', min(img_id), max(img_id), count(*) FROM property_images
UNION ALL SELECT 'favorites', 'favorite_id', min(favorite_id), max(favorite_id), count(*) FROM favorites
UNION ALL SELECT 'inquiries', 'inquiry_id', min(inquiry_id), max(inquiry_id), count(*) FROM inquiries
