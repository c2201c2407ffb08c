-- Per folded city: distinct saved pairs of known listings and those followed by an inquiry.
WITH saved AS (SELECT user_id, property_id, min(created_at) AS first_save FROM favorites
               WHERE user_id IS NOT NULL AND property_id IS NOT NULL GROUP BY ALL),
     per_listing AS (
       SELECT s.property_id, count(*) AS saved_pairs,
              count(*) FILTER (WHERE EXISTS (
                SELECT 1 FROM inquiries i WHERE i.user_id = s.user_id
                AND i.property_id = s.property_id AND i.inquiry_at > s.first_save)) AS converted_pairs
       FROM saved s
       GROUP BY s.property_id),
     f AS (SELECT translate(upper(rtrim(p.city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, p.city,
                  p.property_id, l.saved_pairs, l.converted_pairs
           FROM properties p JOIN per_listing l ON l.property_id = p.property_id)
SELECT arg_min(city, property_id) AS city, sum(saved_pairs) AS saved_pairs,
       sum(converted_pairs) AS converted_pairs,
       CAST(sum(converted_pairs) AS DOUBLE) / sum(saved_pairs) AS conversion_rate
FROM f GROUP BY city_key
