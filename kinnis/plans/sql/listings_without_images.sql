-- Listings without any photo.
SELECT property_id, city, status FROM properties p
WHERE NOT EXISTS (SELECT 1 FROM property_images i WHERE i.property_id = p.property_id)
