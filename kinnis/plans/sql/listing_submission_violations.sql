-- Every rule each distinct submission breaks.
WITH s AS (SELECT DISTINCT ON (seq) * FROM listing_submissions ORDER BY seq),
     v AS (
       SELECT seq, 'not_null' AS rule, 'owner_id' AS column_name FROM s WHERE owner_id IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'address' AS column_name FROM s WHERE address IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'city' AS column_name FROM s WHERE city IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'state' AS column_name FROM s WHERE state IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'price' AS column_name FROM s WHERE price IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'bedrooms' AS column_name FROM s WHERE bedrooms IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'bathrooms' AS column_name FROM s WHERE bathrooms IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'sqft' AS column_name FROM s WHERE sqft IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'status' AS column_name FROM s WHERE status IS NULL
       UNION ALL
       SELECT seq, 'not_null' AS rule, 'property_type' AS column_name FROM s WHERE property_type IS NULL
       UNION ALL
       SELECT seq, 'owner_unknown', 'owner_id' FROM s WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
       UNION ALL
       SELECT seq, 'enum', 'status' FROM s WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('active', 'sold', 'pending')
       UNION ALL
       SELECT seq, 'enum', 'property_type' FROM s WHERE property_type IS NOT NULL AND lower(rtrim(property_type)) NOT IN ('condo', 'house', 'apartment', 'townhouse', 'land')
       UNION ALL
       SELECT seq, 'domain', 'address' FROM s WHERE length(address) > 255
       UNION ALL
       SELECT seq, 'domain', 'city' FROM s WHERE length(city) > 100
       UNION ALL
       SELECT seq, 'domain', 'state' FROM s WHERE length(state) > 100
       UNION ALL
       SELECT seq, 'domain', 'zipcode' FROM s WHERE length(zipcode) > 20
       UNION ALL
       SELECT seq, 'domain', 'description' FROM s WHERE octet_length(encode(description)) > 65535
       UNION ALL
       SELECT seq, 'domain', 'price' FROM s WHERE abs(price) >= 1000000000000
       UNION ALL
       SELECT seq, 'domain', 'bedrooms' FROM s WHERE bedrooms < 0 OR bedrooms > 255
       UNION ALL
       SELECT seq, 'domain', 'bathrooms' FROM s WHERE bathrooms < 0 OR bathrooms > 255
       UNION ALL
       SELECT seq, 'domain', 'sqft' FROM s WHERE sqft < 0 OR sqft > 4294967295
       UNION ALL
       SELECT seq, 'domain', 'owner_id' FROM s WHERE owner_id < 0 OR owner_id > 4294967295)
SELECT DISTINCT seq, rule, column_name FROM v
