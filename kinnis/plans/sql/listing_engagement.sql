-- Per listing: photos, distinct savers, inquiries and latest inquiry time.
WITH im AS (SELECT property_id, count(*) AS n FROM property_images GROUP BY property_id),
     fv AS (SELECT property_id, count(DISTINCT user_id) AS n FROM favorites GROUP BY property_id),
     iq AS (SELECT property_id, count(*) AS n, max(inquiry_at) AS last_at
            FROM inquiries GROUP BY property_id)
SELECT p.property_id, coalesce(im.n, 0) AS image_count, coalesce(fv.n, 0) AS favorite_users,
       coalesce(iq.n, 0) AS inquiry_count, iq.last_at AS last_inquiry_at
FROM properties p
LEFT JOIN im ON im.property_id = p.property_id
LEFT JOIN fv ON fv.property_id = p.property_id
LEFT JOIN iq ON iq.property_id = p.property_id
