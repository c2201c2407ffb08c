-- First click of every user-listing pair not yet saved, numbered after the stored favorites.
WITH c AS (SELECT DISTINCT ON (seq) * FROM favorite_clicks ORDER BY seq),
     f AS (SELECT *, row_number() OVER (PARTITION BY user_id, property_id ORDER BY seq) AS rn FROM c),
     n AS (SELECT * FROM f WHERE rn = 1 AND NOT EXISTS (
             SELECT 1 FROM favorites s WHERE s.user_id = f.user_id AND s.property_id = f.property_id))
SELECT (SELECT coalesce(max(favorite_id), 0) FROM favorites) + row_number() OVER (ORDER BY seq)
         AS favorite_id,
       seq, user_id, property_id, date_trunc('second', clicked_at) AS created_at
FROM n
