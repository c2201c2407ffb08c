-- Per agent with an account: inquiries, answered ones, and the median seconds to the first answer.
WITH answers AS (
  SELECT i.agent_id, i.inquiry_id, min(epoch(r.replied_at - i.inquiry_at)) AS seconds
  FROM inquiries i
  LEFT JOIN inquiry_replies r ON r.inquiry_id = i.inquiry_id AND r.replied_at >= i.inquiry_at
  WHERE i.agent_id IN (SELECT user_id FROM users)
  GROUP BY ALL)
SELECT agent_id, count(*) AS inquiry_count, count(seconds) AS answered_count, median(seconds) AS median_seconds
FROM answers GROUP BY agent_id
