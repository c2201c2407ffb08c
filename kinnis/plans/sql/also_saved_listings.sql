WITH saved AS (SELECT DISTINCT user_id, property_id FROM favorites WHERE property_id IN (SELECT property_id FROM properties)),
     savers AS (SELECT property_id, count(*) AS n FROM saved GROUP BY 1),
     both_saved AS (SELECT a.property_id, b.property_id AS similar_id, count(*) AS common_users
                    FROM saved a JOIN saved b ON a.user_id = b.user_id AND a.property_id <> b.property_id GROUP BY 1, 2),
     compared AS (SELECT c.property_id, c.similar_id, c.common_users,
                         CAST(c.common_users AS DOUBLE) / (x.n + y.n - c.common_users) AS similarity
                  FROM both_saved c JOIN savers x ON x.property_id = c.property_id JOIN savers y ON y.property_id = c.similar_id)
SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY similarity DESC, similar_id) AS position,
       similar_id, common_users, similarity
FROM compared QUALIFY position <= 10
