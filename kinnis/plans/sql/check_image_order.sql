-- Photos and uploads whose slot number is not positive.
SELECT DISTINCT 'property_images' AS source, img_id AS row_id, img_order FROM property_images WHERE img_order <= 0
UNION ALL
SELECT DISTINCT 'image_uploads', seq, img_order FROM image_uploads WHERE img_order <= 0
