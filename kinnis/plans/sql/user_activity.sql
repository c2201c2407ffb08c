-- Per user: listings owned, favorites saved, inquiries sent and handled as agent.
WITH o AS (SELECT owner_id AS k, count(*) AS n FROM properties GROUP BY 1),
     f AS (SELECT user_id AS k, count(*) AS n FROM favorites GROUP BY 1),
     s AS (SELECT user_id AS k, count(*) AS n FROM inquiries GROUP BY 1),
     a AS (SELECT agent_id AS k, count(*) AS n FROM inquiries WHERE agent_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, coalesce(o.n, 0) AS listings_owned, coalesce(f.n, 0) AS favorites_saved,
       coalesce(s.n, 0) AS inquiries_sent, coalesce(a.n, 0) AS inquiries_as_agent
FROM users u
LEFT JOIN o ON o.k = u.user_id LEFT JOIN f ON f.k = u.user_id
LEFT JOIN s ON s.k = u.user_id LEFT JOIN a ON a.k = u.user_id
