-- Newest inquiries of the 30 days before 2025-07-01 on active or unknown-status listings.
SELECT i.inquiry_id, u.username, p.address, i.message, i.inquiry_at
FROM inquiries i
JOIN users u ON u.user_id = i.user_id
JOIN properties p ON p.property_id = i.property_id
WHERE i.inquiry_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
  AND (p.status IS NULL OR lower(rtrim(p.status)) = 'active')
ORDER BY i.inquiry_at DESC, i.inquiry_id
LIMIT 10
