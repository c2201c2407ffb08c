-- Per agent named by inquiries: inquiry count and distinct listings.
WITH a AS (SELECT agent_id, count(*) AS inquiry_count, count(DISTINCT property_id) AS listing_count
           FROM inquiries WHERE agent_id IS NOT NULL GROUP BY agent_id)
SELECT a.agent_id, u.username, a.inquiry_count, a.listing_count
FROM users u JOIN a ON a.agent_id = u.user_id
