-- One row per null cell in a required column.
SELECT 'users' AS table_name, user_id AS row_id, 'user_id' AS column_name FROM users WHERE user_id IS NULL
UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'username' AS column_name FROM users WHERE username IS NULL
UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'email' AS column_name FROM users WHERE email IS NULL
UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'password_hash' AS column_name FROM users WHERE password_hash IS NULL
UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'created_at' AS column_name FROM users WHERE created_at IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'property_id' AS column_name FROM properties WHERE property_id IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'owner_id' AS column_name FROM properties WHERE owner_id IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'address' AS column_name FROM properties WHERE address IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'city' AS column_name FROM properties WHERE city IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'state' AS column_name FROM properties WHERE state IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'price' AS column_name FROM properties WHERE price IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'bedrooms' AS column_name FROM properties WHERE bedrooms IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'bathrooms' AS column_name FROM properties WHERE bathrooms IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'sqft' AS column_name FROM properties WHERE sqft IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'listing_at' AS column_name FROM properties WHERE listing_at IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'status' AS column_name FROM properties WHERE status IS NULL
UNION ALL SELECT 'properties' AS table_name, property_id AS row_id, 'property_type' AS column_name FROM properties WHERE property_type IS NULL
UNION ALL SELECT 'favorites' AS table_name, favorite_id AS row_id, 'favorite_id' AS column_name FROM favorites WHERE favorite_id IS NULL
UNION ALL SELECT 'favorites' AS table_name, favorite_id AS row_id, 'user_id' AS column_name FROM favorites WHERE user_id IS NULL
UNION ALL SELECT 'favorites' AS table_name, favorite_id AS row_id, 'property_id' AS column_name FROM favorites WHERE property_id IS NULL
UNION ALL SELECT 'favorites' AS table_name, favorite_id AS row_id, 'created_at' AS column_name FROM favorites WHERE created_at IS NULL
UNION ALL SELECT 'property_images' AS table_name, img_id AS row_id, 'img_id' AS column_name FROM property_images WHERE img_id IS NULL
UNION ALL SELECT 'property_images' AS table_name, img_id AS row_id, 'property_id' AS column_name FROM property_images WHERE property_id IS NULL
UNION ALL SELECT 'property_images' AS table_name, img_id AS row_id, 'img_url' AS column_name FROM property_images WHERE img_url IS NULL
UNION ALL SELECT 'property_images' AS table_name, img_id AS row_id, 'img_order' AS column_name FROM property_images WHERE img_order IS NULL
UNION ALL SELECT 'inquiries' AS table_name, inquiry_id AS row_id, 'inquiry_id' AS column_name FROM inquiries WHERE inquiry_id IS NULL
UNION ALL SELECT 'inquiries' AS table_name, inquiry_id AS row_id, 'user_id' AS column_name FROM inquiries WHERE user_id IS NULL
UNION ALL SELECT 'inquiries' AS table_name, inquiry_id AS row_id, 'property_id' AS column_name FROM inquiries WHERE property_id IS NULL
UNION ALL SELECT 'inquiries' AS table_name, inquiry_id AS row_id, 'inquiry_at' AS column_name FROM inquiries WHERE inquiry_at IS NULL
