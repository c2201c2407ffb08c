-- Values beyond declared text lengths, unsigned ranges or decimal precision.
SELECT DISTINCT 'users' AS source, user_id AS row_id, 'user_id' AS column_name FROM users WHERE (user_id < 0 OR user_id > 4294967295)
UNION ALL SELECT DISTINCT 'users' AS source, user_id AS row_id, 'username' AS column_name FROM users WHERE length(username) > 50
UNION ALL SELECT DISTINCT 'users' AS source, user_id AS row_id, 'email' AS column_name FROM users WHERE length(email) > 100
UNION ALL SELECT DISTINCT 'users' AS source, user_id AS row_id, 'password_hash' AS column_name FROM users WHERE length(password_hash) > 255
UNION ALL SELECT DISTINCT 'users' AS source, user_id AS row_id, 'phone_number' AS column_name FROM users WHERE length(phone_number) > 20
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'property_id' AS column_name FROM properties WHERE (property_id < 0 OR property_id > 4294967295)
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'owner_id' AS column_name FROM properties WHERE (owner_id < 0 OR owner_id > 4294967295)
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'address' AS column_name FROM properties WHERE length(address) > 255
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'city' AS column_name FROM properties WHERE length(city) > 100
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'state' AS column_name FROM properties WHERE length(state) > 100
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'zipcode' AS column_name FROM properties WHERE length(zipcode) > 20
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'price' AS column_name FROM properties WHERE abs(price) >= 1000000000000
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'description' AS column_name FROM properties WHERE octet_length(encode(description)) > 65535
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'bedrooms' AS column_name FROM properties WHERE (bedrooms < 0 OR bedrooms > 255)
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'bathrooms' AS column_name FROM properties WHERE (bathrooms < 0 OR bathrooms > 255)
UNION ALL SELECT DISTINCT 'properties' AS source, property_id AS row_id, 'sqft' AS column_name FROM properties WHERE (sqft < 0 OR sqft > 4294967295)
UNION ALL SELECT DISTINCT 'property_images' AS source, img_id AS row_id, 'img_id' AS column_name FROM property_images WHERE (img_id < 0 OR img_id > 4294967295)
UNION ALL SELECT DISTINCT 'property_images' AS source, img_id AS row_id, 'property_id' AS column_name FROM property_images WHERE (property_id < 0 OR property_id > 4294967295)
UNION ALL SELECT DISTINCT 'property_images' AS source, img_id AS row_id, 'img_url' AS column_name FROM property_images WHERE length(img_url) > 255
UNION ALL SELECT DISTINCT 'property_images' AS source, img_id AS row_id, 'img_order' AS column_name FROM property_images WHERE (img_order < 0 OR img_order > 4294967295)
UNION ALL SELECT DISTINCT 'property_images' AS source, img_id AS row_id, 'alt_text' AS column_name FROM property_images WHERE length(alt_text) > 255
UNION ALL SELECT DISTINCT 'favorites' AS source, favorite_id AS row_id, 'favorite_id' AS column_name FROM favorites WHERE (favorite_id < 0 OR favorite_id > 4294967295)
UNION ALL SELECT DISTINCT 'favorites' AS source, favorite_id AS row_id, 'user_id' AS column_name FROM favorites WHERE (user_id < 0 OR user_id > 4294967295)
UNION ALL SELECT DISTINCT 'favorites' AS source, favorite_id AS row_id, 'property_id' AS column_name FROM favorites WHERE (property_id < 0 OR property_id > 4294967295)
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'inquiry_id' AS column_name FROM inquiries WHERE (inquiry_id < 0 OR inquiry_id > 4294967295)
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'user_id' AS column_name FROM inquiries WHERE (user_id < 0 OR user_id > 4294967295)
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'property_id' AS column_name FROM inquiries WHERE (property_id < 0 OR property_id > 4294967295)
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'agent_id' AS column_name FROM inquiries WHERE (agent_id < 0 OR agent_id > 4294967295)
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'message' AS column_name FROM inquiries WHERE octet_length(encode(message)) > 65535
UNION ALL SELECT DISTINCT 'inquiries' AS source, inquiry_id AS row_id, 'phone_number' AS column_name FROM inquiries WHERE length(phone_number) > 20
UNION ALL SELECT DISTINCT 'user_signups' AS source, seq AS row_id, 'username' AS column_name FROM user_signups WHERE length(username) > 50
UNION ALL SELECT DISTINCT 'user_signups' AS source, seq AS row_id, 'email' AS column_name FROM user_signups WHERE length(email) > 100
UNION ALL SELECT DISTINCT 'user_signups' AS source, seq AS row_id, 'password_hash' AS column_name FROM user_signups WHERE length(password_hash) > 255
UNION ALL SELECT DISTINCT 'user_signups' AS source, seq AS row_id, 'phone_number' AS column_name FROM user_signups WHERE length(phone_number) > 20
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'owner_id' AS column_name FROM listing_submissions WHERE (owner_id < 0 OR owner_id > 4294967295)
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'address' AS column_name FROM listing_submissions WHERE length(address) > 255
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'city' AS column_name FROM listing_submissions WHERE length(city) > 100
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'state' AS column_name FROM listing_submissions WHERE length(state) > 100
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'zipcode' AS column_name FROM listing_submissions WHERE length(zipcode) > 20
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'price' AS column_name FROM listing_submissions WHERE abs(price) >= 1000000000000
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'description' AS column_name FROM listing_submissions WHERE octet_length(encode(description)) > 65535
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'bedrooms' AS column_name FROM listing_submissions WHERE (bedrooms < 0 OR bedrooms > 255)
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'bathrooms' AS column_name FROM listing_submissions WHERE (bathrooms < 0 OR bathrooms > 255)
UNION ALL SELECT DISTINCT 'listing_submissions' AS source, seq AS row_id, 'sqft' AS column_name FROM listing_submissions WHERE (sqft < 0 OR sqft > 4294967295)
UNION ALL SELECT DISTINCT 'image_uploads' AS source, seq AS row_id, 'property_id' AS column_name FROM image_uploads WHERE (property_id < 0 OR property_id > 4294967295)
UNION ALL SELECT DISTINCT 'image_uploads' AS source, seq AS row_id, 'img_url' AS column_name FROM image_uploads WHERE length(img_url) > 255
UNION ALL SELECT DISTINCT 'image_uploads' AS source, seq AS row_id, 'img_order' AS column_name FROM image_uploads WHERE (img_order < 0 OR img_order > 4294967295)
UNION ALL SELECT DISTINCT 'image_uploads' AS source, seq AS row_id, 'alt_text' AS column_name FROM image_uploads WHERE length(alt_text) > 255
