-- Accounts and account requests whose username and email both fold to ''.
SELECT DISTINCT 'users' AS source, user_id AS row_id FROM users
WHERE translate(upper(rtrim(username)), 'ÄÖÕÜŠŽ', 'AOOUSZ') = ''
  AND translate(upper(rtrim(email)), 'ÄÖÕÜŠŽ', 'AOOUSZ') = ''
UNION ALL
SELECT DISTINCT 'user_signups', seq FROM user_signups
WHERE translate(upper(rtrim(username)), 'ÄÖÕÜŠŽ', 'AOOUSZ') = ''
  AND translate(upper(rtrim(email)), 'ÄÖÕÜŠŽ', 'AOOUSZ') = ''
