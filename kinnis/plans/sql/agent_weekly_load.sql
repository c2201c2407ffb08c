-- Per known agent and Monday-based week: inquiries naming them and distinct askers.
SELECT agent_id, CAST(date_trunc('week', inquiry_at) AS DATE) AS week_start,
       count(*) AS inquiry_count, count(DISTINCT user_id) AS askers
FROM inquiries i
WHERE agent_id IS NOT NULL AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.agent_id)
GROUP BY 1, 2
