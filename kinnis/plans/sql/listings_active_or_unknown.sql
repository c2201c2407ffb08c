-- Listings whose status is null or active.
SELECT property_id, status FROM properties
WHERE status IS NULL OR lower(rtrim(status)) = 'active'
