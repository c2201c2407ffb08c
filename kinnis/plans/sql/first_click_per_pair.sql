-- Per user-listing pair among the clicks: first seq, its time and distinct clicks.
WITH c AS (SELECT DISTINCT ON (seq) * FROM favorite_clicks ORDER BY seq)
SELECT user_id, property_id, min(seq) AS first_seq, arg_min(clicked_at, seq) AS first_clicked_at,
       count(*) AS click_count
FROM c GROUP BY user_id, property_id
