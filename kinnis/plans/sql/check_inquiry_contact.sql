-- Inquiries with neither a non-blank message nor a non-blank phone number (spaces only trimmed).
SELECT inquiry_id, message, phone_number FROM inquiries
WHERE NOT coalesce(message IS NOT NULL AND octet_length(encode(trim(message, ' '))) > 0, false)
  AND NOT coalesce(phone_number IS NOT NULL AND octet_length(encode(trim(phone_number, ' '))) > 0, false)
