-- Users ranked by listings owned (any status), owners of nothing count 0; first 10.
WITH u AS (SELECT row_number() OVER () AS rid, user_id, username FROM users),
     c AS (SELECT owner_id, count(*) AS n FROM properties GROUP BY owner_id)
SELECT u.user_id, u.username, coalesce(c.n, 0) AS listing_count
FROM u LEFT JOIN c ON c.owner_id = u.user_id
ORDER BY listing_count DESC, u.user_id
LIMIT 10
