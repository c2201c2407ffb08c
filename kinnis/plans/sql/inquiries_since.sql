-- Every inquiry at or after 2025-06-01, future ones included.
SELECT inquiry_id, user_id, property_id, inquiry_at
FROM inquiries WHERE inquiry_at >= TIMESTAMP '2025-06-01 00:00:00'
