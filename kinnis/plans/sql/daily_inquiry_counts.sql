-- Inquiries per calendar day with distinct listings asked about.
SELECT CAST(inquiry_at AS DATE) AS inquiry_day, count(*) AS inquiry_count,
       count(DISTINCT property_id) AS listing_count
FROM inquiries GROUP BY 1
