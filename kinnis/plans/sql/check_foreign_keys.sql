-- Child rows whose non-null link names no parent row.
SELECT 'fk_prop_owner' AS constraint_name, property_id AS row_id, owner_id AS missing_id
FROM properties WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fk_img_property', img_id, property_id FROM property_images
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM properties WHERE property_id IS NOT NULL)
UNION ALL SELECT 'fk_inq_user', inquiry_id, user_id FROM inquiries
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'fk_inq_property', inquiry_id, property_id FROM inquiries
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM properties WHERE property_id IS NOT NULL)
UNION ALL SELECT 'fk_inq_agent', inquiry_id, agent_id FROM inquiries
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
