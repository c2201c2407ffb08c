-- New listings per folded city and calendar month.
SELECT translate(upper(rtrim(city)), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key,
       CAST(date_trunc('month', listing_at) AS DATE) AS listing_month, count(*) AS listing_count
FROM properties GROUP BY 1, 2
