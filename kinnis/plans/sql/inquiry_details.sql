-- Every inquiry with its asker and its listing.
SELECT i.inquiry_id, u.username, p.address, p.city, p.status, i.agent_id, i.message, i.inquiry_at
FROM inquiries i
JOIN users u ON u.user_id = i.user_id
JOIN properties p ON p.property_id = i.property_id
