-- Rows repeating a unique key held by a row with a lower primary key (text folded).
WITH u AS (SELECT user_id AS row_id,
                  translate(upper(rtrim(username)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS un,
                  translate(upper(rtrim(email)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS em FROM users),
     i AS (SELECT img_id AS row_id, property_id,
                  translate(upper(rtrim(img_url)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS url, img_order
           FROM property_images),
     k AS (
       SELECT 'unique_username' AS constraint_name, row_id,
              min(row_id) OVER (PARTITION BY un) AS kept_id FROM u WHERE un IS NOT NULL
       UNION ALL
       SELECT 'unique_email', row_id, min(row_id) OVER (PARTITION BY em) FROM u WHERE em IS NOT NULL
       UNION ALL
       SELECT 'unique_favorite', favorite_id, min(favorite_id) OVER (PARTITION BY user_id, property_id)
       FROM favorites WHERE user_id IS NOT NULL AND property_id IS NOT NULL
       UNION ALL
       SELECT 'unique_property_image', row_id, min(row_id) OVER (PARTITION BY property_id, url)
       FROM i WHERE property_id IS NOT NULL AND url IS NOT NULL
       UNION ALL
       SELECT 'unique_img_order_per_property', row_id, min(row_id) OVER (PARTITION BY property_id, img_order)
       FROM i WHERE property_id IS NOT NULL AND img_order IS NOT NULL)
SELECT constraint_name, row_id, kept_id FROM k WHERE row_id > kept_id
