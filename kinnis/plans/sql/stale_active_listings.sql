-- Active listings listed 90+ days before 2025-07-01 with no inquiry in the 30 days before it.
WITH last AS (SELECT property_id, max(inquiry_at) AS last_inquiry_at FROM inquiries GROUP BY property_id)
SELECT p.property_id, p.owner_id, p.city, p.listing_at, l.last_inquiry_at
FROM properties p LEFT JOIN last l ON l.property_id = p.property_id
WHERE lower(rtrim(p.status)) = 'active'
  AND p.listing_at <= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY
  AND (l.last_inquiry_at IS NULL OR l.last_inquiry_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY)
