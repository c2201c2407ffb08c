-- Every user ranked by the collation's username order, ties by user_id.
SELECT row_number() OVER (ORDER BY translate(upper(rtrim(username)), 'ÄÖÕÜŠŽ', 'AOOUSZ'), user_id)
         AS name_rank, user_id, username, email
FROM users
